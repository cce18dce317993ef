"""Pseudonyms for personal data: every detected entity gets a keyed surrogate of its own kind and form."""

from __future__ import annotations

import hashlib
import random
import re
import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import SharedTables

# Titles before a name, by the gender they show (n: none).
TITLES = {"m": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "господин"),
          "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа"),
          "n": ("Dr", "Prof", "Professor")}
# Syllables of invented names by script, and what given names end in by gender.
SYLLABLES = {"latin": ("ba", "da", "fe", "go", "ka", "li", "mo", "na", "pe", "ri", "so", "tu", "va", "wi", "ze"),
             "cyrillic": ("ба", "ва", "га", "до", "зе", "ко", "ли", "мо", "на", "пе", "ри", "со", "ту", "фе", "ша")}
ENDINGS = {("latin", "m"): "n", ("latin", "f"): "a", ("cyrillic", "m"): "н", ("cyrillic", "f"): "а"}

_TITLE = "|".join(t for titles in TITLES.values() for t in titles)
_UPPER, _LETTER = r"[^\W\d_a-zа-яà-ÿ]", r"[^\W\d_]"
# A capitalised word that is no title itself.
_NAME = rf"(?<!{_LETTER})(?!(?:{_TITLE})(?!{_LETTER})){_UPPER}{_LETTER}+"
# What can stand before a word of a name: a degree, an initial, the O' of O'Neill, or particles.
_BEFORE = (rf"(?:(?:Dr|Prof|Professor)\.? |{_UPPER}(?:\. ?|['’]| )"
           r"|(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|bin|al|zu|ten|ter)[ -])*")
NAME = re.compile(_NAME)
TITLED = re.compile(rf"\b({_TITLE})\.? ({_BEFORE}{_NAME}(?:[ -]{_BEFORE}{_NAME})*)")
# What a secret follows: a label such as api_key, authToken or "password", then = or a colon.
_LABEL = (r"(?:(?i:token|secret|password)|(?<![^\W\d_])(?i:key)|(?<=[a-z])Key|(?i:(?<=api)key))"
          r"\\?[\"'`]?[ \t]*[=:]+>?[ \t]*")
# Every text with a secret has one of these in lower case.
SECRET_HINTS = ("token", "key", "secret", "password", "akia")
PATTERNS = (
    ("email", re.compile(r"(?<![\w.%+-])[\w.%+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}")),
    ("secret", re.compile(_LABEL + r"""(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|(\S*[^\W_]|\S+))"""
                          r"|\bAKIA[0-9A-Z]{16}\b")),
    ("iban", re.compile(r"\b[A-Z]{2}\d{2}(?: ?\d{4}){3,7}(?: ?\d{1,3})?\b")),
    ("ip", re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)")),
    ("card", re.compile(r"(?<![\w-])[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,4}(?![\w-])")),
    ("phone", re.compile(r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}"
                         r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)")),
)


def find_names(text: str) -> list[tuple[int, int, str, str]]:
    """``(start, end, kind, name)`` of every mention of the names that follow a title somewhere in the text.

    All capitalised words after the title belong to the name. The last one is a family name,
    those before it are given names with the title's gender. Mentions in capitals have the
    name's usual spelling as ``name``.
    """
    full, alone, given, family, spelling = {}, {}, {}, {}, {}
    for match in TITLED.finditer(text):
        words = NAME.findall(match[2])
        for word in words:
            if not word.isupper():
                spelling[word.upper()] = word
        *first, last = [word.upper() for word in words]
        kind = "given " + next(gender for gender, titles in TITLES.items() if match[1] in titles)
        if first:
            if kind != "given n" or (*first, last) not in full:  # Dr Ann Lee may be Mrs Ann Lee elsewhere in the text
                full[*first, last] = [kind] * len(first) + ["family"]
            given |= {word: kind for word in first if given.get(word, "given n") == "given n"}
        (family if first else alone)[last] = "family"
    if not alone and not full:
        return []
    kinds = alone | given | family  # a name seen only alone may be one that is given elsewhere
    mentions = [match for match in NAME.finditer(text) if match[0].upper() in kinds]
    words, out = [match[0].upper() for match in mentions], []
    lengths = sorted({len(name) for name in full}, reverse=True)
    while len(out) < len(words):
        at = len(out)
        name = next((key for n in lengths if (key := tuple(words[at:at + n])) in full), None)
        for kind in full[name] if name else [kinds[words[at]]]:
            match, word = mentions[len(out)], words[len(out)]
            out.append((*match.span(), kind, spelling.get(word, word.title())))
    return out


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """``(start, end, kind, entity)`` of the personal data in a whole text, in order and without overlaps.

    Whatever stands after a label such as ``token =`` or ``password:`` is a secret, with or
    without quotes, as a plain word can be one too.
    Names are those that follow a title somewhere in the text. Each word of a name is an entity, so
    that all mentions agree.
    """
    found, small = find_names(text), text.lower()
    for kind, pattern in PATTERNS:
        if kind == "email" and "@" not in text or kind == "secret" and not any(hint in small for hint in SECRET_HINTS):
            continue
        for match in pattern.finditer(text):
            value = match.lastindex or 0
            found.append((*match.span(value), kind, match[value]))
    found.sort(key=lambda span: (span[0], -span[1]))
    out = []
    for span in found:
        if not out or span[0] >= out[-1][1]:
            out.append(span)
    return out


def _luhn(digits: list[int]) -> int:
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10


@lru_cache(maxsize=1024)
def syllables_of(letter: str) -> tuple[str, tuple[str, ...]]:
    """The script of a letter and what names in it are made of: syllables, or else letters that stand near it in Unicode."""
    script = unicodedata.name(letter, "LATIN").split()[0].lower()
    if script in SYLLABLES:
        return script, SYLLABLES[script]
    near = [c for c in map(chr, range(ord(letter) & ~63, (ord(letter) | 63) + 1)) if c.isalpha() and not c.isupper()]
    return script, tuple(c for c in near if unicodedata.name(c, "").lower().startswith(script)) or SYLLABLES["latin"]


def surrogate(kind: str, entity: str, key: str, attempt: int = 0) -> str:
    """A stand-in of the same kind and form, fixed by the key, the entity and the attempt.

    Digits stay digits, letters keep their case, and punctuation stays. Country codes and
    mail's top-level domains are kept; card numbers that pass the checksum get ones that do.
    From the ninth attempt on, the form is given up for a longer surrogate, as its form may be used up.
    """
    seed = hashlib.blake2b(f"{kind}\0{entity}\0{attempt}".encode("utf-8", "replace"),
                           key=hashlib.sha256(key.encode()).digest()).digest()
    draw = random.Random(int.from_bytes(seed, "big"))
    more = "".join(draw.choice("0123456789") for _ in range(attempt - 7)) if attempt > 7 else ""
    if kind == "ip":
        return ".".join(str(draw.randrange(1, 255)) for _ in range(4))
    if kind == "family" or kind.startswith("given"):
        script, syllables = syllables_of(entity[0])
        length = draw.randrange(2, 4) if script in SYLLABLES else len(entity)
        name = "".join(draw.choice(syllables) for _ in range(length + len(more)))
        name = name.capitalize() + ENDINGS.get((script, kind[-1]), "") * (kind != "family")
        return name.upper() if entity.isupper() else name
    keep = {"phone": re.match(r"\+\d{1,3}(?=\D)|", entity).end(), "iban": 2, "card": 1,
            "secret": 4 if entity.startswith("AKIA") else 0}.get(kind, 0)
    end = entity.rindex(".") if kind == "email" else len(entity)
    out = [draw.choice("0123456789") if c.isdigit() else draw.choice("abcdefghijklmnopqrstuvwxyz") if c.islower()
           else draw.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c.isupper() else c for c in entity[keep:end]]
    text = entity[:keep] + "".join(out)
    if kind == "card" and not _luhn([int(c) for c in entity if c.isdigit()]):
        rest = _luhn([int(c) for c in text[:-1] + "0" if c.isdigit()])
        text = text[:-1] + str(-rest % 10)
    return more + text + entity[end:] if kind == "email" else text + more


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entities(kind, entity)`` with a ``surrogate`` each, all different and none a real entity.

    Where surrogates collide, the first entity keeps its own and the others draw again.
    """
    tables = SharedTables(entities.sparkSession)
    entities = tables.keep(entities.distinct())
    draw = F.pandas_udf(lambda kinds, names, attempts: pd.Series(
        [surrogate(*row, attempt) for *row, attempt in zip(kinds, names, [key] * len(names), attempts)], dtype=object),
        "string")
    real = entities.select(F.col("entity").alias("surrogate")).distinct()
    done, waiting, attempt = None, entities, 0
    while attempt == 0 or waiting.head(1):
        drawn = tables.keep(waiting.select("kind", "entity", draw("kind", "entity", F.lit(attempt)).alias("surrogate")))
        free = drawn.join(real, "surrogate", "left_anti")
        free = free if done is None else free.join(done, "surrogate", "left_anti")
        won = tables.keep(free.groupBy("surrogate").agg(F.min(F.struct("kind", "entity")).alias("of"))
                          .select("of.kind", "of.entity", "surrogate"))
        done = won if done is None else done.union(won)
        waiting, attempt = tables.keep(drawn.join(won, ["kind", "entity"], "left_anti")), attempt + 1
    return tables.finish(done)


def entities_of(texts: pd.Series) -> pd.Series:
    """The entities of each text, with the end of the one before; null for a text without any.

    ``capitals`` marks mentions of a name in capitals.
    """
    out = []
    for text in texts:
        found = find_entities(text) if text else []
        before = [0, *(end for _, end, _, _ in found)]
        out.append([dict(before=b, start=start, end=end, kind=kind, entity=entity,
                         capitals=entity != text[start:end] and text[start:end].isupper())
                    for b, (start, end, kind, entity) in zip(before, found)] or None)
    return pd.Series(out, dtype=object)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs(doc_id, text)`` with personal data replaced, and the number of ``entities`` in each text.

    An entity has one surrogate in all documents, and two entities never share
    one. Texts are written once beside their entities; only those with any
    are shuffled. Returns one row per input row: ``doc_id, text, entities``. Null texts
    stay null; texts without personal data stay as they are.
    """
    tables = SharedTables(docs.sparkSession)
    found = F.pandas_udf(
        entities_of, "array<struct<before:int,start:int,end:int,kind:string,entity:string,capitals:boolean>>")
    texts = tables.keep(docs.select("doc_id", "text", found("text").alias("found"))
                        .withColumn("row", F.monotonically_increasing_id()))
    spans = texts.select("row", F.explode("found").alias("span")).select("row", "span.*")
    named = assign_surrogates(spans.select("kind", "entity"), key)
    written = F.when(F.col("capitals"), F.upper("surrogate")).otherwise(F.col("surrogate")).alias("surrogate")
    spans = tables.keep(spans.join(named, ["kind", "entity"]).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "before", written))).alias("spans")))
    parts = F.transform("spans", lambda s: F.concat(
        F.substring(F.col("text"), s["before"] + 1, s["start"] - s["before"]), s["surrogate"]))
    tail = F.substring(F.col("text"), F.element_at("spans", -1)["end"] + 1, F.length("text"))
    changed = texts.where("found is not null").join(spans, "row").select(
        "doc_id", F.concat(F.array_join(parts, ""), tail).alias("text"), F.size("spans").alias("entities"))
    return texts.where("found is null").select("doc_id", "text", F.lit(0).alias("entities")).union(changed)

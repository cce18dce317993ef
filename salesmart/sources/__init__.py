"""Source table schemas, reading with a column check, and batch storage of the warehouse layers."""

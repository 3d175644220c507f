"""Generic stateful operators: latest-row selection, keyed upsert, high-water
mark appends, type 2 history and data-quality checks."""

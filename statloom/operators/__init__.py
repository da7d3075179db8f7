"""Statistical operators as DataFrame transformations, chainable with ``df.transform``.

Columns are passed by name. ``by`` lists the grouping columns, where NULL is a valid key; if it is
omitted, the whole table is one group. An operator that adds a column preserves all rows and
overwrites any existing column of that name. Names starting with two underscores are reserved for
internal columns.
"""

"""DataFrame transformations for item-based collaborative filtering.

Ids may be integers or strings and keep their type. Operators whose output is far larger than
their input first measure that input to size their tasks, so they run Spark jobs when called.
"""

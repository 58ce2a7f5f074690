"""Short, runnable PySpark examples for people coming from PostgreSQL and pandas.

Each recipe shows one operation on the library's tables. Where Spark's default behavior differs
from those tools (null ordering, weekday numbering, rounding, string lengths), the recipe uses
a helper that matches them. The equivalent SQL is in the ``sql`` folder.
"""

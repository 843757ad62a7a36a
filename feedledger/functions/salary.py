"""Reading numbers out of free-text salaries with built-in expressions only.

The rule is deliberately naive and kept as is: commas are deleted, every run of ASCII
digits is read as an integer, currency, ``k`` suffixes, periods and decimal points are
ignored.  So ``$80k - $100k`` gives 80 and 100, ``$25.50/hr`` gives 25 and 50, and
``EUR 60.000`` gives 60 and 0.  A digit run beyond the signed 64-bit range makes the
reading NULL rather than wrong.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that mark a variable component in a salary text.
BONUS_WORDS = ("bonus", "performance", "commission")


def salary_numbers(salary: Column) -> Column:
    """array<bigint> of the digit runs after deleting commas; NULL for a NULL text or an
    out-of-range run."""
    runs = F.regexp_extract_all(F.replace(salary, F.lit(","), F.lit("")), F.lit("[0-9]+"), 0)
    nums = F.transform(runs, lambda r: r.try_cast("bigint"))
    overflow = F.exists(nums, lambda n: n.isNull())
    return F.when(salary.isNotNull() & ~overflow, nums)


def salary_estimate(salary: Column) -> Column:
    """Single-number estimate: none -> NULL, one -> it, more -> floor of the mean of the
    first two.  Lower-casing first does not change the digits."""
    nums = salary_numbers(F.lower(salary))
    first = F.get(nums, 0)
    second = F.get(nums, 1)
    both = (first.cast("decimal(20,0)") + second.cast("decimal(20,0)")) / F.lit(2)
    return (
        F.when(F.size(nums) == 1, first)
        .when(F.size(nums) >= 2, F.floor(both).cast("bigint"))
    )


def salary_band(salary: Column) -> tuple[Column, Column, Column]:
    """(min, max, mean) from the first two numbers, unordered; a lone number fills both."""
    nums = salary_numbers(salary)
    first = F.get(nums, 0)
    second = F.coalesce(F.get(nums, 1), first)
    mean = ((first.cast("decimal(20,0)") + second.cast("decimal(20,0)")) / F.lit(2)).cast("double")
    return first, second, mean


def has_bonus_words(salary: Column) -> Column:
    """True when the lower-cased text contains any bonus word; false for NULL too."""
    low = F.lower(salary)
    hit = F.lit(False)
    for w in BONUS_WORDS:
        hit = hit | F.coalesce(low.contains(w), F.lit(False))
    return hit

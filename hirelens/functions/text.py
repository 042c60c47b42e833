"""Column expressions for posting text: whitespace, title case, role key, job id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.functions.rules import JOB_ID_HEX_DIGITS

_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def has_text(col: Column) -> Column:
    """True when the value is not NULL and holds a non-whitespace character."""
    return col.isNotNull() & col.rlike(r"(?U)\S")


def normalize_whitespace(col: Column) -> Column:
    """NULL to '', strip Unicode whitespace, collapse inner runs to one space."""
    stripped = F.regexp_replace(F.coalesce(col, F.lit("")), r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(stripped, r"(?U)\s+", " ")


def title_case(col: Column) -> Column:
    """Title case as Python's ``str.title``: each run of cased letters gets a
    capital first letter and lower-case rest; other characters end a run."""
    runs = F.regexp_extract_all(col, F.lit(f"([{_CASED}]+|[^{_CASED}]+)"), 1)
    cased = F.transform(
        runs, lambda r: F.when(r.rlike(f"^[{_CASED}]"), F.initcap(r)).otherwise(r))
    return F.when(col.isNull(), None).otherwise(F.array_join(cased, ""))


def title_normalized(title: Column) -> Column:
    """Lower-cased role key keeping only a-z, digits, whitespace and '/'."""
    return F.regexp_replace(
        F.regexp_replace(F.lower(title), r"[^a-z0-9\s/]", ""), r"(?U)^\s+|\s+$", "")


def job_id(source: Column, title: Column, company: Column, location: Column,
           hex_digits: int = JOB_ID_HEX_DIGITS) -> Column:
    """First hex digits of the MD5 of the four key fields, joined without separator."""
    key = F.concat_ws("", F.coalesce(source, F.lit("")), F.coalesce(title, F.lit("")),
                      F.coalesce(company, F.lit("")), F.coalesce(location, F.lit("")))
    return F.substring(F.md5(key), 1, hex_digits)


def ilike_contains(col: Column, keyword: str) -> Column:
    """SQL ``ILIKE '%keyword%'``: '%' and '_' inside the keyword stay wildcards."""
    return col.ilike(f"%{keyword}%")

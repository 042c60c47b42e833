"""The Spark cleaner against a per-row Python cleaner written from the rule
definitions with Python's re module, over every raw posting of the tables."""

import hashlib
import os
import re

import pandas as pd
import pytest

from hirelens.functions import rules as R
from hirelens.operators import clean as C


def ws(s):
    return re.sub(r"\s+", " ", s or "").strip()


def salary(raw):
    if not raw:
        return None, None, "", ""
    low = raw.lower()
    currency = ""
    for needles, code in R.CURRENCY_RULES:
        if any(n in low for n in needles):
            currency = code
            break
    if re.search(R.HOURLY_PATTERN, low):
        period = "hourly"
    elif re.search(R.MONTHLY_PATTERN, low):
        period = "monthly"
    else:
        period = "annual"
    shapes = [(low, R.LPA_RANGE_PATTERN, 2, R.LAKH), (low, R.LPA_SINGLE_PATTERN, 1, R.LAKH),
              (raw, R.RANGE_PATTERN, 2, 1), (raw, R.SINGLE_PATTERN, 1, 1)]
    for i, (text, pattern, last, scale) in enumerate(shapes):
        m = re.search(pattern, text)
        if not m:
            continue
        if i < 2:
            period = "annual"
        try:
            lo = float(m.group(1).replace(",", "")) * scale
            hi = float(m.group(last).replace(",", "")) * scale
        except ValueError:
            return None, None, currency, period
        factor = {"monthly": 12, "hourly": 2080}.get(period, 1)
        return lo * factor, hi * factor, currency, period
    return None, None, currency, period


def first_rule(text, rules, default, flags=0):
    for pattern, label in rules:
        if re.search(pattern, text, flags):
            return label
    return default


def clean_row(row):
    title = ws(row["title"]).title()
    company, location = ws(row["company"]), ws(row["location"])
    key = (row["source"] or "") + title + company + location
    lo, hi, currency, period = salary(row["salary_raw"])
    text = (row["description"] or "").lower()
    return {
        "job_id": hashlib.md5(key.encode("utf-8")).hexdigest()[:12],
        "title": title,
        "title_normalized": re.sub(r"[^a-z0-9\s/]", "", title.lower()).strip(),
        "company": company, "location": location,
        "salary_min": lo, "salary_max": hi, "salary_currency": currency,
        "salary_period": period,
        "skills": sorted({label for p, label in R.SKILL_RULES if re.search(p, text)}),
        "experience_level": first_rule(f"{title} {row['description'] or ''}".lower(),
                                       R.EXPERIENCE_RULES, R.NO_EXPERIENCE_LABEL),
        "city": first_rule(location, R.CITY_RULES, location.split(",")[0].strip(), re.I),
    }


def python_clean(raw):
    rows = raw[raw["title"].map(lambda t: bool(t and t.strip()))]
    rows = rows.sort_values(["file_name", "pos"])
    out = {}
    for _, row in rows.iterrows():
        cleaned = clean_row(row)
        out.setdefault(cleaned["job_id"], (row["file_name"], row["pos"], cleaned))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_spark_cleaner_equals_python_cleaner(spark, data_dir, scale):
    path = os.path.join(data_dir, scale, "raw_postings.parquet")
    want = python_clean(pd.read_parquet(path))
    got = {r["job_id"]: r for r in C.clean_postings(spark.read.parquet(path)).collect()}
    assert sorted(got) == sorted(want)
    for job_id, (file_name, pos, fields) in want.items():
        row = got[job_id]
        assert (row["file_name"], row["pos"]) == (file_name, pos)
        for name, value in fields.items():
            assert row[name] == value, (job_id, name, row[name], value)

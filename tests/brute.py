"""Plain pandas versions of the chart reports, written from their definitions,
to check the Spark plans against."""

import decimal
import math

import numpy as np
import pandas as pd

LEVELS = ["Entry Level", "Junior (1–3 yrs)", "Mid Level (3–6 yrs)", "Senior (6+ yrs)",
          "Management", "Not specified"]


def load(folder):
    jobs = pd.read_parquet(f"{folder}/warehouse_jobs.parquet")
    for c in ("salary_min", "salary_max"):
        jobs[c] = jobs[c].map(lambda v: None if v is None else float(v)).astype("float64")
    links = pd.read_parquet(f"{folder}/warehouse_job_skills.parquet")
    return jobs, links


def half_up(v, digits=0):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    q = decimal.Decimal(1).scaleb(-digits)
    return float(decimal.Decimal(repr(float(v))).quantize(q, rounding=decimal.ROUND_HALF_UP))


def rupee(v):
    if v >= 100_000:
        return "₹" + str(int(decimal.Decimal(repr(float(v) / 100_000)).quantize(
            decimal.Decimal(1), rounding=decimal.ROUND_HALF_EVEN))) + "L"
    return "₹" + f"{int(math.trunc(v)):,}"


def top_skills(links, n):
    counts = links.groupby("skill_name")["job_id"].nunique().reset_index(name="job_count")
    return counts.sort_values(["job_count", "skill_name"], ascending=[False, True]).head(n)


def cooccurrence(links, top_n):
    top = set(top_skills(links, top_n)["skill_name"])
    per_job = links[links["skill_name"].isin(top)].groupby("job_id")["skill_name"].apply(set)
    counts = {}
    for skills in per_job:
        ordered = sorted(skills)
        for i, a in enumerate(ordered):
            for b in ordered[i + 1:]:
                counts[(a, b)] = counts.get((a, b), 0) + 1
    return counts


def cooccurrence_matrix(links, top_n=15):
    pairs = cooccurrence(links, top_n)
    names = sorted({s for p in pairs for s in p})
    return {(a, b): (0 if a == b else pairs.get((min(a, b), max(a, b)), 0))
            for a in names for b in names}


def salary_by_role(jobs):
    rows = jobs[jobs["salary_min"].notna()]
    keys = ["title_normalized", "experience_level", "city", "salary_currency"]
    out = []
    for key, g in rows.groupby(keys, dropna=False):
        maxes = g["salary_max"].dropna()
        out.append(dict(zip(["role", "experience_level", "city", "salary_currency"], key),
                        job_count=len(g), avg_salary_min=half_up(g["salary_min"].mean()),
                        avg_salary_max=half_up(maxes.mean()) if len(maxes) else None,
                        median_salary=half_up(float(np.median(g["salary_min"])))))
    return pd.DataFrame(out)


def role_salary_ranges(jobs, top_n=12):
    bands = salary_by_role(jobs)
    bands = bands[bands["job_count"] >= 5]
    totals = bands.groupby("role")["job_count"].sum().reset_index()
    keep = totals.sort_values(["job_count", "role"], ascending=[False, True]).head(top_n)["role"]
    rows = bands[bands["role"].isin(set(keep))].copy()
    rows["role_label"] = rows["role"].map(lambda r: r.title()[:30])
    out = []
    for label, g in rows.groupby("role_label"):
        median = float(np.median(g["median_salary"]))
        out.append((label, g["avg_salary_min"].mean(), g["avg_salary_max"].dropna().mean(),
                    median, rupee(median)))
    return sorted(out, key=lambda r: (r[3], r[0]))


def salary_box(jobs):
    out = []
    for order, level in enumerate(LEVELS, start=1):
        x = jobs[(jobs["experience_level"] == level) & jobs["salary_min"].notna()]["salary_min"]
        if not len(x):
            continue
        x = x.to_numpy()
        q1, med, q3 = np.percentile(x, [25, 50, 75])
        iqr = q3 - q1
        low = x[x >= q1 - 1.5 * iqr]
        high = x[x <= q3 + 1.5 * iqr]
        wlo = q1 if not len(low) or low.min() > q1 else low.min()
        whi = q3 if not len(high) or high.max() < q3 else high.max()
        outliers = int(((x < wlo) | (x > whi)).sum())
        out.append((level, order, len(x), q1, med, q3, float(wlo), float(whi), outliers))
    return out


def skills_by_roles_pivot(jobs, links, roles):
    lists = {}
    for role in roles:
        ids = set(jobs[jobs["title_normalized"].str.lower().str.contains(role, regex=False,
                                                                          na=False)]["job_id"])
        freq = links[links["job_id"].isin(ids)].groupby("skill_name").size().reset_index(
            name="freq")
        top = freq.sort_values(["freq", "skill_name"], ascending=[False, True]).head(10)
        if len(top):
            lists[role.title()] = dict(zip(top["skill_name"], top["freq"]))
    counts = {}
    for top in lists.values():
        for s in top:
            counts[s] = counts.get(s, 0) + 1
    shared = [s for s, c in counts.items() if c >= 2]
    if not lists:
        return set()
    first = lists[min(lists)]
    kept = sorted(shared, key=lambda s: (-first.get(s, 0), s))[:15]
    return {(s, role, int(top.get(s, 0))) for s in kept for role, top in lists.items()}

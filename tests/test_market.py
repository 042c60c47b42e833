"""Market reports against plain versions of their definitions; all rows are made up."""

import random
import statistics
from decimal import Decimal

import pytest

from hirelens.operators import clean as C
from hirelens.plans import estimates, market
from hirelens.schemas import RAW_POSTING

JOBS = ("job_id string, source string, title string, title_normalized string, company string, city string, "
        "experience_level string, salary_min decimal(15,2), salary_max decimal(15,2), salary_currency string, "
        "scraped_at timestamp")
LINKS = "job_id string, skill_name string"


def made_up_jobs(rng, count, pay):
    levels = ["Junior", "Senior", None]
    jobs, links = [], []
    for i in range(count):
        level = rng.choice(levels)
        paid = pay(rng, level)
        job_id = f"{rng.randrange(16):x}{i:06x}"
        jobs.append((job_id, rng.choice(["indeed", "linkedin"]), "T", rng.choice(["analyst", "Analyst  ", "", None]),
                     rng.choice(["Acme", "acme", "Nordlys", ""]), rng.choice(["Pune", " pune", None]), level,
                     None if paid is None else Decimal(paid), None, rng.choice(["INR", "INR", "INR", "", None]), None))
        links += [(job_id, s) for s in ("SQL", "Excel", "Java") if rng.random() < 0.4]
    return jobs, links + [("unknown", "SQL")]


def test_premium_equals_plain_medians(spark):
    rng = random.Random(2)
    jobs, links = made_up_jobs(rng, 400, lambda r, _: r.choice([None, r.randrange(0, 40) * 1000, 5000]))
    got = {(r["skill_name"], r["salary_currency"]): tuple(r)[2:] for r in market.skill_salary_premium(
        spark.createDataFrame(jobs, JOBS), spark.createDataFrame(links, LINKS)).collect()}
    assert len(got) == 9
    for (skill, currency), (n_with, n_without, with_, without, premium) in got.items():
        has = {j for j, s in links if s == skill}
        paid = [(j[0] in has, float(j[7])) for j in jobs if j[7] is not None and j[9] == currency]
        asked, others = ([p for h, p in paid if h == side] for side in (True, False))
        assert (n_with, n_without) == (len(asked), len(others))
        assert (with_, without) == (statistics.median(asked), statistics.median(others))
        assert premium == pytest.approx((with_ - without) * 100 / without)
    only = market.skill_salary_premium(spark.createDataFrame([jobs[0][:7] + (Decimal(1), None, "INR", None)], JOBS),
                                       spark.createDataFrame([(jobs[0][0], "SQL")], LINKS)).first()
    assert tuple(only)[2:] == (1, 0, 1.0, None, None)


def test_lifespans_count_later_runs_of_the_same_search(spark):
    def row(name, pos, title, query, salary, at):
        return (name, pos, "indeed", title, "Acme", "Pune", "", "", "", salary, query, None, at)

    rows = [row("a", 0, "Analyst", None, " ", "2024-01-03T10:00:00"), row("a", 1, "Analyst", None, "5 LPA", ""),
            row("b", 0, "analyst ", None, "6 LPA", "2024-01-01T10:00:00"), row("b", 1, "Baker", "x", None, "soon"),
            row("c", 0, "", None, "", ""), row("d", 0, "Cook", None, "", None), row("e", 0, "Cook", "x", "", None)]
    raw = spark.createDataFrame(rows + rows[:3], RAW_POSTING)
    titles = C.prepare_keys(raw).select("job_id", "title").distinct()
    got = {r["title"]: r for r in market.posting_lifespans(raw).join(titles, "job_id").collect()}
    assert set(got) == {"Analyst", "Baker", "Cook"}
    a = got["Analyst"]
    assert (a["runs_seen"], a["runs_missed"], a["first_salary"], a["last_salary"]) == (2, 2, "5 LPA", "6 LPA")
    assert (a["first_seen"].day, a["last_seen"].day) == (1, 3)
    assert (got["Baker"]["runs_missed"], got["Baker"]["first_seen"], got["Baker"]["last_salary"]) == (1, None, None)
    assert (got["Cook"]["runs_seen"], got["Cook"]["runs_missed"]) == (2, 0)


def test_openings_merge_boards(spark):
    rng = random.Random(7)
    jobs, links = made_up_jobs(rng, 150, lambda r, _: r.choice([None, 1000]))
    got = market.merge_openings(spark.createDataFrame(jobs, JOBS), spark.createDataFrame(links, LINKS)).collect()
    assert sum(r["jobs"] for r in got) == 150
    groups = {}
    for j in jobs:
        parts = tuple(" ".join((x or "").lower().split()) for x in (j[3], j[4], j[5]))
        groups.setdefault(parts if all(parts) else j[0], []).append(j)
    assert len(got) == len(groups)
    by_id = {r["opening_id"]: r for r in got}
    for members in groups.values():
        first = min(members)
        r = by_id[first[0]]
        ids = {m[0] for m in members}
        assert (r["title"], r["company"], r["city"], r["jobs"]) == (first[2], first[4], first[5], len(members))
        assert r["sources"] == sorted({m[1] for m in members})
        assert r["skills"] == sorted({s for j, s in links if j in ids})
        paid = [m for m in sorted(members) if m[7] is not None]
        assert (r["salary_min"], r["salary_currency"]) == ((paid[0][7], paid[0][9]) if paid else (None, None))


def errors(jobs, got):
    pay = {j[0]: float(j[7]) for j in jobs if j[7] is not None and j[9] == "INR"}
    learned = statistics.median(p for j, p in pay.items() if j[0] > "3")
    held = [r for r in got if r["held_out"]]
    assert {r["job_id"] for r in held} == {j for j in pay if j[0] <= "3"} and len(held) >= 100
    assert {r["job_id"] for r in got if not r["held_out"]} == {j[0] for j in jobs if j[7] is None}
    assert all(r["estimated_salary"] > 0 for r in got)
    return (statistics.mean(abs(r["estimated_salary"] - pay[r["job_id"]]) for r in held),
            statistics.mean(abs(learned - pay[r["job_id"]]) for r in held))


@pytest.mark.parametrize("pay, share", [
    (lambda r, level: {"Junior": 400_000, "Senior": 3_000_000, None: 900_000}[level], 0.25),
    (lambda r, level: int(r.paretovariate(1.2) * 300_000), 1.1),
    (lambda r, level: None if r.random() < 0.2 else r.randrange(1, 90) * 100_000, 1.1)])
def test_estimates_stay_close(spark, pay, share):
    jobs, links = made_up_jobs(random.Random(9), 1300, pay)
    got = estimates.estimate_salaries(spark.createDataFrame(jobs, JOBS), spark.createDataFrame(links, LINKS)).collect()
    ours, plain = errors(jobs, got)
    assert ours <= share * plain


def test_held_out_salaries_teach_nothing(spark):
    jobs, links = made_up_jobs(random.Random(9), 60, lambda r, _: r.randrange(1, 90) * 1000)
    changed = [j[:7] + (Decimal(1),) + j[8:] if j[0] <= "3" else j for j in jobs]
    frames = [spark.createDataFrame(rows, JOBS) for rows in (jobs, changed)]
    links = spark.createDataFrame(links, LINKS)
    a, b = (sorted(map(tuple, estimates.estimate_salaries(f, links).collect())) for f in frames)
    assert a == b
    assert estimates.estimate_salaries(frames[0].where("job_id < '4'"), links).collect() == []

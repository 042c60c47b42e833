"""Skill and role reports against plain versions of their definitions; all rows are made up."""

import datetime as dt
import random
import re

from hirelens.operators import clean as C
from hirelens.plans import market, new_skills, seekers
from hirelens.schemas import RAW_POSTING


def plain_pieces(text):
    return {f"  {w} "[i:i + 3] for w in re.findall(r"[^\W_]+", (text or "").lower()) for i in range(len(w) + 1)}


def test_roles_equal_plain_similarity(spark):
    titles = ["Data Analyst", "ANALYST,  data", "Senior Data Analyst (f/m)", "Baker", "!!", "", None, "Développeur Ünix 7",
              "Dat", "Engineer Data Data", "a"]
    roles = ["Data Analyst", "data analyst", "Data Engineer", "--", None, "Développeur", "A"]
    rng = random.Random(3)
    jobs = [(str(i), t, rng.choice(roles)) for i, t in enumerate(titles * 4)]
    for rows in (jobs, [(j, t, None) for j, t, _ in jobs]):
        got = seekers.match_roles(spark.createDataFrame(rows, "job_id string, title string, search_query string"))
        found = {r["job_id"]: (r["role"], r["similarity"]) for r in got.collect()}
        searched = {q for _, _, q in rows if plain_pieces(q)}
        assert len(found) == len(rows)
        for job_id, title, _ in rows:
            mine = plain_pieces(title)
            score, role = min(((-len(mine & plain_pieces(q)) / len(mine | plain_pieces(q)), q) for q in searched),
                              default=(0, None))
            assert found[job_id] == (role if -score >= 0.3 else None, -score), title


def plain_path(demands, known):
    known, out = set(known), []
    while left := [d - known for d in demands if d - known]:
        skills = set().union(*left)
        best = min(skills, key=lambda s: (-sum(d == {s} for d in left), -sum(s in d for d in left), s))
        gained = sum(d == {best} for d in left)
        known.add(best)
        out.append((len(out) + 1, best, gained, sum(d <= known for d in demands)))
    return out


def test_learning_path_equals_plain_choice(spark):
    rng = random.Random(4)
    demands = {str(i): {s for s in "abcdeFG" if rng.random() < 0.3} for i in range(60)}
    links = [(j, s) for j, d in demands.items() for s in d] * 2 + [("unknown", "zzz")]
    jobs = spark.createDataFrame([(j,) for j in demands], "job_id string")
    links = spark.createDataFrame(links, "job_id string, skill_name string")
    linked = [d for d in demands.values() if d]
    for known in ((), ("a", "f", "nothing")):
        got = [tuple(r) for r in seekers.learning_path(jobs, links, known).orderBy("step").collect()]
        assert got == plain_path(linked, known)
        assert got[-1][3] == len(linked)
    assert seekers.learning_path(jobs, links.limit(0)).collect() == []


def test_hidden_skills_rank_high(spark):
    rng = random.Random(5)
    skills = ["python", "rust", "c++", "node.js", "excel", "scala", "dbt"]
    prose = [f"{a}{b}" for a in ("re", "un", "over", "out") for b in ("port", "view", "line", "plan", "team")]
    texts = []
    for _ in range(200):
        words = " ".join(rng.choices(prose, k=30))
        texts.append(f"{words}. Our stack: {', '.join(rng.sample(skills, 4))}. {words}!")
    jobs = spark.createDataFrame([(t,) for t in texts + [None, "", "++ --"]], "description string")
    rules = [(rf"\b{w}\b", w) for w in ("python", "excel", "scala", "dbt")]
    got = {r["term"]: r for r in new_skills.unlisted_skills(jobs, rules).collect()}
    assert set(got) == {"rust", "c++", "node.js", "our", "stack"} | set(prose)
    ranked = sorted(got, key=lambda t: -got[t]["score"])
    assert set(ranked[:3]) == {"rust", "c++", "node.js"}
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert got["rust"]["jobs"] == sum("rust" in t for t in texts) and got["stack"]["jobs"] == 200


def test_terms_lose_outer_signs(spark):
    rows = spark.createDataFrame([(".NET. C++ -- a-b- 3.5.",)] * 5, "description string")
    assert {r["term"] for r in new_skills.unlisted_skills(rows, [("zzz", "Z")]).collect()} == {"net", "c++", "a-b", "3.5"}


def test_posting_dates(spark):
    at = "2024-05-20T08:00:00"
    cases = {  # wording and scrape time of each scrape, then the date and whether it is exact
        "Dated": ([("2024-05-01T10", None)], (dt.date(2024, 5, 1), True)),
        "Prefixed": ([(" POSTED  3  days ago", at)], (dt.date(2024, 5, 17), True)),
        "One": ([("1 day ago", at), ("Just posted", at)], (dt.date(2024, 5, 19), True)),
        "Bound": ([("30+ days ago", at), ("today", at)], (dt.date(2024, 4, 20), False)),
        "Tie": ([("Active 2 days ago", at), ("today", at)], (dt.date(2024, 5, 20), True)),
        "Null": ([(None, at)], (dt.date(2024, 5, 20), False)),
        "Far": ([("12345 days ago", at), ("2024-02-30", at)], (dt.date(2024, 5, 20), False)),
        "Lost": ([("today", ""), ("3 days ago", None), ("today", "soon")], (None, None))}
    rows = [("f", i, "indeed", title, "Acme", "Pune", told, "", "", "", "", "", scraped)
            for title, (scrapes, _) in cases.items() for i, (told, scraped) in enumerate(scrapes * 2)]
    raw = spark.createDataFrame(rows + [("f", 9, "indeed", " ", "", "", "today", "", "", "", "", "", at)], RAW_POSTING)
    titles = C.prepare_keys(raw).select("job_id", "title").distinct()
    got = {r["title"]: (r["posted_on"], r["exact"]) for r in market.posting_dates(raw).join(titles, "job_id").collect()}
    assert got == {title: want for title, (_, want) in cases.items()}

"""Rule sets that decide the cleaner's output.

Each rule set is an ordered list of (pattern, label) pairs.  Callers may pass
their own lists to the cleaning functions; these are the defaults.  Patterns
use Java regex syntax and are compiled with the flags in ``REGEX_FLAGS``.
"""

from __future__ import annotations

# Unicode word, digit and space classes and Unicode case folding (U), and '.'
# stops only at '\n' (d), so patterns behave as in Python's re module.
REGEX_FLAGS = "(?dU)"

# Skill taxonomy: pattern -> display label, matched against lower-cased text.
SKILL_RULES: list[tuple[str, str]] = [
    # Languages
    (r"\bpython\b", "Python"),
    (r"\br\b(?:\s+programming)?", "R"),
    (r"\bsql\b", "SQL"),
    (r"\bjava\b(?!script)", "Java"),
    (r"\bscala\b", "Scala"),
    (r"\bc\+\+", "C++"),
    (r"\bjavascript\b|\bjs\b", "JavaScript"),
    # Data / ML
    (r"\bpandas\b", "pandas"),
    (r"\bnumpy\b", "NumPy"),
    (r"\bscikit.?learn\b", "scikit-learn"),
    (r"\btensorflow\b", "TensorFlow"),
    (r"\bpytorch\b", "PyTorch"),
    (r"\bkeras\b", "Keras"),
    (r"\bsparkml\b|spark\s+ml\b", "Spark ML"),
    (r"\bxgboost\b", "XGBoost"),
    # Big data
    (r"\bapache\s+spark\b|\bpyspark\b", "Apache Spark"),
    (r"\bhadoop\b", "Hadoop"),
    (r"\bkafka\b", "Kafka"),
    (r"\bairflow\b", "Airflow"),
    (r"\bdbt\b", "dbt"),
    # Databases
    (r"\bpostgresql\b|\bpostgres\b", "PostgreSQL"),
    (r"\bmysql\b", "MySQL"),
    (r"\bmongodb\b", "MongoDB"),
    (r"\bredis\b", "Redis"),
    (r"\bsnowflake\b", "Snowflake"),
    (r"\bbigquery\b", "BigQuery"),
    # Cloud
    (r"\baws\b|amazon\s+web\s+services", "AWS"),
    (r"\bazure\b", "Azure"),
    (r"\bgcp\b|google\s+cloud", "GCP"),
    # BI / visualisation
    (r"\bpower\s*bi\b", "Power BI"),
    (r"\btableau\b", "Tableau"),
    (r"\blooker\b", "Looker"),
    (r"\bmatplotlib\b", "matplotlib"),
    (r"\bseaborn\b", "seaborn"),
    # Tools
    (r"\bgit\b", "Git"),
    (r"\bdocker\b", "Docker"),
    (r"\bkubernetes\b|\bk8s\b", "Kubernetes"),
    (r"\brest\s*api\b|restful", "REST API"),
    (r"\bexcel\b|microsoft\s+excel", "Excel"),
    (r"\bjupyter\b", "Jupyter"),
    # Domain
    (r"\bmachine\s+learning\b|\bml\b", "Machine Learning"),
    (r"\bdeep\s+learning\b", "Deep Learning"),
    (r"\bdata\s+visualization\b", "Data Visualization"),
    (r"\bstatistic", "Statistics"),
    (r"\bnlp\b|natural\s+language\s+processing", "NLP"),
    (r"\bcomputer\s+vision\b", "Computer Vision"),
    (r"\bdata\s+engineering\b", "Data Engineering"),
    (r"\bdata\s+science\b", "Data Science"),
    (r"\bmlops\b", "MLOps"),
    (r"\bci/?cd\b", "CI/CD"),
    (r"\bagile\b", "Agile"),
]

# Seniority: the first rule that matches anywhere wins; order decides.
EXPERIENCE_RULES: list[tuple[str, str]] = [
    (r"fresher|entry.?level|0.?[–-]?1\s*year", "Entry Level"),
    (r"[1-3]\s*[–-]\s*[2-4]\s*year|junior", "Junior (1–3 yrs)"),
    (r"[3-6]\s*[–-]\s*[5-8]\s*year|mid.?level", "Mid Level (3–6 yrs)"),
    (r"[6-9]\s*[–-]?\+?\s*year|senior|lead", "Senior (6+ yrs)"),
    (r"manag|director|head\s+of|vp\b", "Management"),
]
NO_EXPERIENCE_LABEL = "Not specified"

# The six seniority labels in display order (box plot, breakdowns).
LEVEL_ORDER = [
    "Entry Level", "Junior (1–3 yrs)", "Mid Level (3–6 yrs)",
    "Senior (6+ yrs)", "Management", "Not specified",
]

# Canonical cities: case-insensitive, first match wins.
CITY_RULES: list[tuple[str, str]] = [
    (r"bengaluru|bangalore", "Bengaluru"),
    (r"mumbai|bombay", "Mumbai"),
    (r"delhi|new delhi|ncr", "Delhi NCR"),
    (r"hyderabad|hyd\b", "Hyderabad"),
    (r"chennai|madras", "Chennai"),
    (r"pune", "Pune"),
    (r"kolkata|calcutta", "Kolkata"),
    (r"remote|work from home|wfh", "Remote"),
    (r"hybrid", "Hybrid"),
]

# Salary text rules.
CURRENCY_RULES: list[tuple[tuple[str, ...], str]] = [
    # (substrings of the lower-cased text, currency)
    (("₹", "inr", "lpa"), "INR"),
    (("$", "usd"), "USD"),
    (("£", "gbp"), "GBP"),
]
HOURLY_PATTERN = r"\bper\s+hour\b|/hr\b|hourly"
MONTHLY_PATTERN = r"\bper\s+month\b|/mo\b|monthly|p\.m\."

# Amount shapes, tried in order; the first found anywhere decides.
LPA_RANGE_PATTERN = r"([0-9.]+)\s*[-–to]+\s*([0-9.]+)\s*lpa"      # lower-cased text
LPA_SINGLE_PATTERN = r"([0-9.]+)\s*lpa"                            # lower-cased text
RANGE_PATTERN = r"([0-9,]+(?:\.[0-9]+)?)\s*(?:[-–]|to)\s*[₹$£]?\s*([0-9,]+(?:\.[0-9]+)?)"
SINGLE_PATTERN = r"([0-9,]+(?:\.[0-9]+)?)"
LAKH = 100_000
MONTHS_PER_YEAR = 12
HOURS_PER_YEAR = 2080  # 40 hours a week

# Default number of hex digits kept from the posting key's MD5.
JOB_ID_HEX_DIGITS = 12

# Warehouse text limits (characters) checked by the constraint audit.
MAX_LENGTHS = {
    "jobs": {
        "job_id": 20, "source": 20, "title": 300, "title_normalized": 300,
        "company": 200, "location": 200, "city": 100, "salary_raw": 200,
        "salary_currency": 10, "salary_period": 20, "experience_level": 50,
        "search_query": 200, "search_location": 200,
    },
    "job_skills": {"job_id": 20, "skill_name": 100},
    "skills": {"skill_name": 100},
    "scrape_runs": {"run_id": 30},
}
NOT_NULL = {
    "jobs": ["job_id", "source", "title"],
    "job_skills": ["job_id", "skill_name"],
    "skills": ["skill_name"],
    "scrape_runs": ["run_id"],
}
DESCRIPTION_MAX_CHARS = 10_000

# Role keywords compared side by side when the caller names none.
DEFAULT_ROLES = ["data analyst", "data engineer", "machine learning",
                 "data scientist", "business analyst"]

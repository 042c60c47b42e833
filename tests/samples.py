"""Small postings built by the tests.  All names, companies and links are made up."""

from hirelens.schemas import RAW_POSTING

DESC_1 = ("We need Python, SQL and pandas. Dashboards in Power BI and Excel. "
          "PostgreSQL and Tableau experience. 2-4 years.")
DESC_2 = ("Senior engineer for ML platforms: TensorFlow, PyTorch, Python, Kubernetes, "
          "Docker and AWS. 6+ years.")


def sample_rows():
    return [
        ("a.json", 0, "linkedin", "  data analyst  ", "Acme Corp", "Bangalore, Karnataka, India",
         "2024-03-15", "https://example.test/1", DESC_1, "8 - 14 LPA", "Data Analyst",
         "Bangalore", "2024-03-15T10:00:00"),
        ("a.json", 1, "indeed", "Machine Learning Engineer", "TechStart", "Hyderabad, Telangana",
         "2024-03-14", "https://example.test/2", DESC_2, "₹25,00,000 - ₹40,00,000",
         "ML Engineer", "Hyderabad", "2024-03-14T11:30:00"),
        ("a.json", 2, "linkedin", "", "Ghost Inc", "Remote", None, "", "", "", "Data Analyst",
         "India", "2024-03-13T09:00:00"),
    ]


def sample(spark, extra=()):
    return spark.createDataFrame(sample_rows() + list(extra), RAW_POSTING)


def one_column(spark, name, values):
    rows = []
    for i, v in enumerate(values):
        row = {f.name: None for f in RAW_POSTING.fields}
        row.update(file_name="t.json", pos=i, source="linkedin", title="Analyst")
        row[name] = v
        rows.append(tuple(row[f.name] for f in RAW_POSTING.fields))
    return spark.createDataFrame(rows, RAW_POSTING)

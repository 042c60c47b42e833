"""Reports and stages built from the operators: skill, salary and overview
reports, dashboard export, and the scrape / clean-and-load / analyse stages."""

"""Column expressions and rule sets: text, salary, skills, level, city, ordering."""

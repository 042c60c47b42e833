"""Rule-driven tags: skills, experience level, canonical city."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.functions import rules as R


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once a row, however often it is used.

    Spark computes a repeated expression anew for each use inside array functions and
    in the later branches of a condition.
    """
    return F.transform(F.array(value), use)[0]


def _may_contain(low: Column, needles: Sequence[str]) -> Column | None:
    test = None
    for needle in needles:
        part = low.contains(needle)
        test = part if test is None else (test | part)
    return test


# An alternative of the form \bword\b, optionally followed by an optional
# non-capturing group or a negative lookahead that starts with a letter: both
# tails are redundant after the closing \b (a word character cannot follow it).
_WORD_ALTERNATIVE = re.compile(r"^\\b([a-z0-9]+)\\b(?:\(\?:[^()|]*\)\?|\(\?![a-z][^()|]*\))?$")


def _split_alternatives(pattern: str) -> list[str]:
    """Top-level alternatives of a pattern (``|`` outside groups and classes)."""
    parts, depth, in_class, start, i = [], 0, False, 0, 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            i += 2
            continue
        if in_class:
            in_class = ch != "]"
        elif ch == "[":
            in_class = True
        elif ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "|" and depth == 0:
            parts.append(pattern[start:i])
            start = i + 1
        i += 1
    parts.append(pattern[start:])
    return parts


def word_forms(pattern: str) -> tuple[list[str], list[str]]:
    """(whole words, other alternatives) of a rule pattern.

    A whole-word alternative ``\bword\b`` occurs in a text exactly when the
    word is one of the text's maximal runs of Unicode word characters, the
    same classes ``\b`` uses under ``(?U)``; the rest stay regexes.
    """
    words, others = [], []
    for alt in _split_alternatives(pattern):
        m = _WORD_ALTERNATIVE.match(alt)
        (words if m else others).append(m.group(1) if m else alt)
    return words, others


_LITERAL = re.compile(r"[a-z0-9/]")
_CLASS = re.compile(r"\[(?:\\.|[^\[\]\\])+\]")
_CODED = re.compile(r"\\[0-9QEckux]")  # quotations, back references, characters by number


def required_literals(alternative: str) -> list[str] | None:
    """Literal runs every match of a group-free alternative must contain, or
    None when the alternative is not a plain sequence (groups, alternation,
    counted repeats).  A class, or a character made optional by ``?`` or ``*``, ends a run."""
    alternative = _CLASS.sub(".", alternative)
    if any(ch in alternative for ch in "()[]|{") or _CODED.search(alternative):
        return None
    runs, cur, i = [], "", 0
    while i < len(alternative):
        ch = alternative[i]
        if ch == "\\" and i + 1 < len(alternative):
            nxt = alternative[i + 1]
            lit = nxt if nxt in "+.*?/" else None
            i += 2
        else:
            lit = ch if _LITERAL.match(ch) else None
            i += 1
        optional = i < len(alternative) and alternative[i] in "?*"
        if lit is not None and not optional:
            cur += lit
        else:
            if cur:
                runs.append(cur)
            cur = ""
    if cur:
        runs.append(cur)
    return runs


def _literal_gate(low: Column, alternatives: Sequence[str]) -> Column | None:
    """A substring test that every match of one of the alternatives passes."""
    gate = None
    for alt in alternatives:
        runs = required_literals(alt)
        if not runs:
            return None
        test = None
        for run in runs:
            part = low.contains(run)
            test = part if test is None else (test & part)
        gate = test if gate is None else (gate | test)
    return gate


# Word characters are letters, digits and the underscore; unlike Java's own class,
# marks and joiners, as in emoji bullets, are not.
WORD = r"\p{L}\p{N}_"
_BOUNDARY = f"(?:(?<=[{WORD}])(?![{WORD}])|(?<![{WORD}])(?=[{WORD}]))"
_OPENING = re.compile(r"^\\b([a-z0-9]+)(?![a-z0-9?*+{])")
_CLOSING = re.compile(r"(?<![\\a-z0-9])([a-z0-9]+)\\b")


def word_boundaries(pattern: str) -> str:
    """The alternative with each ``\\b`` as a boundary of these word characters.

    Before a word it is looked for only where the word has been found, which spares a test
    at every character of the text.
    """
    pattern = _OPENING.sub(lambda m: f"{m[1]}(?<![{WORD}]{m[1]})", pattern)
    pattern = _CLOSING.sub(lambda m: f"{m[1]}(?![{WORD}])", pattern)
    return pattern.replace(r"\b", _BOUNDARY)


def word_runs(low: Column) -> Column:
    """The maximal runs of Unicode word characters of a text (with an empty
    string where the text starts or ends with a non-word character)."""
    return F.split(low, f"[^{WORD}]+")


def extract_skills(text: Column, skill_rules: Sequence[tuple[str, str]] = R.SKILL_RULES,
                   hints: dict[str, tuple[str, ...]] | None = None,
                   use_words: bool = True) -> Column:
    """Sorted distinct labels of every skill rule matching the lower-cased text.

    Whole-word alternatives (``\\bword\\b``) are tested against the text's
    word runs, found once per row, instead of scanning the text per rule
    (``use_words``).  A remaining regex runs only where the text contains
    the literal runs any of its matches needs (derived from the pattern, or
    given per label in ``hints`` as substrings one of which a match must
    contain); either way the labels are those of the plain regexes.
    """
    return _once(F.lower(F.coalesce(text, F.lit(""))),
                 lambda low: _skills_in(low, skill_rules, hints or {}, use_words))


def _skills_in(low: Column, skill_rules: Sequence[tuple[str, str]],
               hints: dict[str, tuple[str, ...]], use_words: bool) -> Column:
    forms = [word_forms(p) if use_words else ([], [p]) for p, _ in skill_rules]
    labels_of: dict[str, list[str]] = {}
    for (_, label), (words, _) in zip(skill_rules, forms):
        for word in words:
            labels_of.setdefault(word, []).append(label)
    parts = []
    if labels_of:
        # The rule words found among the text's word runs (array_intersect
        # keeps each once), then their labels: the runs are computed once per
        # row and looked up once.
        lookup = F.create_map(*[x for word, labels in sorted(labels_of.items())
                                for x in (F.lit(word), F.array(*map(F.lit, labels)))])
        found = F.array_intersect(word_runs(low), F.array(*map(F.lit, sorted(labels_of))))
        parts.append(F.flatten(F.transform(found, lambda w: lookup[w])))
    hits = []
    for (_, label), (_, others) in zip(skill_rules, forms):
        if not others:
            continue
        match = low.rlike(R.REGEX_FLAGS + "|".join(map(word_boundaries, others)))
        gate = _literal_gate(low, others) if label not in hints else _may_contain(
            low, hints[label])
        hits.append(F.when(match if gate is None else (gate & match), F.lit(label)))
    if hits:
        parts.append(F.array_compact(F.array(*hits)))
    labels = parts[0] if len(parts) == 1 else F.concat(*parts)
    return F.array_sort(F.array_distinct(labels))


def first_match(text: Column, rules: Sequence[tuple[str, str]], default: Column,
                flags: str = R.REGEX_FLAGS) -> Column:
    """Label of the first rule (in list order) whose pattern occurs in the text."""
    expr = default
    for pattern, label in reversed(list(rules)):
        expr = F.when(text.rlike(flags + pattern), F.lit(label)).otherwise(expr)
    return expr


def _occurs(low: Column, pattern: str) -> Column:
    """Whether the pattern occurs in the text, as ``rlike`` says.

    Its alternatives are looked for one by one: plain words as substrings, the others only
    where the text contains the literals they need.
    """
    if "(" in pattern or _CODED.search(pattern):
        return low.rlike(R.REGEX_FLAGS + pattern)
    found = None
    for alternative in sorted(_split_alternatives(pattern), key=lambda a: not a.isalnum()):
        if re.fullmatch("[a-z0-9]+", alternative):
            part = low.contains(alternative)
        else:
            part = low.rlike(R.REGEX_FLAGS + alternative)
            gate = _literal_gate(low, [alternative])
            part = part if gate is None else gate & part
        found = part if found is None else found | part
    return found


def experience_level(title: Column, description: Column,
                     rules: Sequence[tuple[str, str]] = R.EXPERIENCE_RULES) -> Column:
    """Seniority label of title plus description; rule order decides."""
    text = F.lower(F.concat_ws(" ", F.coalesce(title, F.lit("")),
                               F.coalesce(description, F.lit(""))))

    def first(low: Column) -> Column:
        level = F.lit(R.NO_EXPERIENCE_LABEL)
        for pattern, label in reversed(list(rules)):
            level = F.when(_occurs(low, pattern), F.lit(label)).otherwise(level)
        return level

    return _once(text, first)


def normalize_city(location: Column,
                   rules: Sequence[tuple[str, str]] = R.CITY_RULES) -> Column:
    """Canonical city of a whitespace-normalised location, else the text
    before its first comma, stripped, in original case."""
    loc = F.coalesce(location, F.lit(""))
    fallback = F.regexp_replace(F.split_part(loc, F.lit(","), F.lit(1)),
                                r"(?U)^\s+|\s+$", "")
    return first_match(loc, rules, fallback, flags="(?idU)")

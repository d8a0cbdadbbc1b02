"""Porter (1980) suffix-stripping stemmer written as one Spark SQL expression.

The stemmer is applied to a table of distinct words (the vocabulary), never
to every token, and runs entirely inside the JVM.  The expression is
generated here as SQL text and parsed once, which is much cheaper than
assembling thousands of column objects from Python.

Every letter of a word is marked ``v`` (vowel) or ``c`` (consonant): a, e,
i, o and u are vowels; y is a vowel when the letter before it is a
consonant and a consonant otherwise.  The measure ``m`` of a stem is the
number of vowel-to-consonant transitions in its pattern, the ``m`` of
``[C](VC)^m[V]`` in the paper.  Each step receives the word through a
lambda argument, so the expression grows linearly with the number of steps
instead of copying the earlier steps wherever the word is used.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Suffix rules of the paper, as (suffix, replacement).
STEP2_RULES = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"),
    ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
    ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
    ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
]
STEP3_RULES = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
]
STEP4_SUFFIXES = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]

_names = itertools.count()


def _fresh(prefix: str) -> str:
    return f"{prefix}{next(_names)}"


def _bind(value: str, body) -> str:
    """``body(var)`` with ``value`` bound once to a lambda variable."""
    var = _fresh("x")
    return f"element_at(transform(array({value}), {var} -> {body(var)}), 1)"


def cv_pattern(word: str) -> str:
    i, acc, ch = _fresh("i"), _fresh("acc"), _fresh("ch")
    return (f"aggregate(transform(sequence(1, greatest(length({word}), 1)), {i} -> substring({word}, {i}, 1)), "
            f"'', ({acc}, {ch}) -> concat({acc}, CASE WHEN {ch} IN ('a', 'e', 'i', 'o', 'u') THEN 'v' "
            f"WHEN {ch} = 'y' AND right({acc}, 1) = 'c' THEN 'v' ELSE 'c' END))")


def _measure(p: str, n: str) -> str:
    return f"((length(left({p}, {n})) - length(replace(left({p}, {n}), 'vc', ''))) div 2)"


def _has_vowel(p: str, n: str) -> str:
    return f"(instr(left({p}, {n}), 'v') > 0)"


def _ends_cvc(w: str, p: str, n: str) -> str:
    """*o: the first n letters end consonant-vowel-consonant, the last not w, x or y."""
    return f"(right(left({p}, {n}), 3) = 'cvc' AND substring({w}, {n}, 1) NOT IN ('w', 'x', 'y'))"


def _ends_double_consonant(w: str, p: str) -> str:
    return (f"(length({w}) >= 2 AND substring({w}, length({w}), 1) = substring({w}, length({w}) - 1, 1)"
            f" AND right({p}, 1) = 'c')")


def _apply_rules(w: str, rules, condition) -> str:
    """Replace the longest matching suffix when ``condition(stem_length, suffix)`` holds.

    Only the longest matching suffix is considered; when its condition fails
    the word is left alone, as the paper specifies.
    """
    parts = ["CASE"]
    for suffix, replacement in sorted(rules, key=lambda r: -len(r[0])):
        n = f"(length({w}) - {len(suffix)})"
        parts.append(f"WHEN endswith({w}, '{suffix}') THEN CASE WHEN {condition(n, suffix)} "
                     f"THEN concat(left({w}, {n}), '{replacement}') ELSE {w} END")
    parts.append(f"ELSE {w} END")
    return " ".join(parts)


def _step1a(w, p):
    return _apply_rules(w, [("sses", "ss"), ("ies", "i"), ("ss", "ss"), ("s", "")],
                        lambda n, s: "true")


def _step1b(w, p):
    n = f"length({w})"
    eed = f"endswith({w}, 'eed')"
    ed = f"(endswith({w}, 'ed') AND {_has_vowel(p, f'{n} - 2')})"
    ing = f"(endswith({w}, 'ing') AND {_has_vowel(p, f'{n} - 3')})"
    first = (f"named_struct('stripped', NOT {eed} AND ({ed} OR {ing}), "
             f"'w1', CASE WHEN {eed} THEN CASE WHEN {_measure(p, f'{n} - 3')} > 0 "
             f"THEN left({w}, {n} - 1) ELSE {w} END "
             f"WHEN {ed} THEN left({w}, {n} - 2) WHEN {ing} THEN left({w}, {n} - 3) ELSE {w} END, "
             f"'p', {p})")

    def second(s):
        w1, n1 = f"{s}.w1", f"length({s}.w1)"
        p1 = f"left({s}.p, {n1})"
        fixed = (f"CASE WHEN endswith({w1}, 'at') OR endswith({w1}, 'bl') OR endswith({w1}, 'iz') "
                 f"THEN concat({w1}, 'e') "
                 f"WHEN {_ends_double_consonant(w1, p1)} AND right({w1}, 1) NOT IN ('l', 's', 'z') "
                 f"THEN left({w1}, {n1} - 1) "
                 f"WHEN {_measure(p1, n1)} = 1 AND {_ends_cvc(w1, p1, n1)} THEN concat({w1}, 'e') "
                 f"ELSE {w1} END")
        return f"CASE WHEN {s}.stripped THEN {fixed} ELSE {w1} END"

    return _bind(first, second)


def _step1c(w, p):
    n = f"length({w})"
    return (f"CASE WHEN endswith({w}, 'y') AND {_has_vowel(p, f'{n} - 1')} "
            f"THEN concat(left({w}, {n} - 1), 'i') ELSE {w} END")


def _step2(w, p):
    return _apply_rules(w, STEP2_RULES, lambda n, s: f"{_measure(p, n)} > 0")


def _step3(w, p):
    return _apply_rules(w, STEP3_RULES, lambda n, s: f"{_measure(p, n)} > 0")


def _step4(w, p):
    def condition(n, suffix):
        base = f"{_measure(p, n)} > 1"
        if suffix == "ion":
            return f"({base} AND substring({w}, {n}, 1) IN ('s', 't'))"
        return base
    return _apply_rules(w, [(s, "") for s in STEP4_SUFFIXES], condition)


def _step5a(w, p):
    n = f"(length({w}) - 1)"
    m = _measure(p, n)
    return (f"CASE WHEN endswith({w}, 'e') AND ({m} > 1 OR ({m} = 1 AND NOT {_ends_cvc(w, p, n)})) "
            f"THEN left({w}, {n}) ELSE {w} END")


def _step5b(w, p):
    n = f"length({w})"
    return f"CASE WHEN endswith({w}, 'll') AND {_measure(p, n)} > 1 THEN left({w}, {n} - 1) ELSE {w} END"


STEPS = [_step1a, _step1b, _step1c, _step2, _step3, _step4, _step5a, _step5b]


def _with_pattern(step, word: str) -> str:
    return _bind(word, lambda x: _bind(f"named_struct('w', {x}, 'p', {cv_pattern(x)})",
                                       lambda s: step(f"{s}.w", f"{s}.p")))


def porter_sql(word: str) -> str:
    """SQL text of the Porter stem of ``word`` (a SQL expression over a-z words)."""
    def run(w: str) -> str:
        for step in STEPS:
            w = _with_pattern(step, w)
        return w
    return _bind(word, lambda w: f"CASE WHEN length({w}) <= 2 THEN {w} ELSE {run(w)} END")


def porter_stem(column: str) -> Column:
    """The Porter stem of the named column of lower-case a-z words.

    Words of one or two letters stay as they are.
    """
    return F.expr(porter_sql(f"`{column}`"))


def stem_words(words: DataFrame, word_col: str = "word", stem_col: str = "stem") -> DataFrame:
    """Add the Porter stem of ``word_col`` (lower-case a-z words) as ``stem_col``."""
    return words.withColumn(stem_col, porter_stem(word_col))

"""The Porter (1980) suffix-stripping stemmer, and a vectorised Spark wrapper.

The stemmer is a small per-word helper.  Spark applies it through an Arrow
``pandas_udf`` over whole token arrays, with a per-worker memo, so each
distinct word is stemmed once per Python worker and no shuffle or join is
needed to bring stems back to their documents.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VOWELS = frozenset("aeiou")


def _is_cons(w: str, i: int) -> bool:
    ch = w[i]
    if ch in _VOWELS:
        return False
    if ch == "y":
        return i == 0 or not _is_cons(w, i - 1)
    return True


def _measure(s: str) -> int:
    """m in [C](VC)^m[V]."""
    n, i, size = 0, 0, len(s)
    while i < size and _is_cons(s, i):
        i += 1
    while i < size:
        while i < size and not _is_cons(s, i):
            i += 1
        if i >= size:
            break
        while i < size and _is_cons(s, i):
            i += 1
        n += 1
    return n


def _has_vowel(s: str) -> bool:
    return any(not _is_cons(s, i) for i in range(len(s)))


def _double_cons(s: str) -> bool:
    return len(s) >= 2 and s[-1] == s[-2] and _is_cons(s, len(s) - 1)


def _cvc(s: str) -> bool:
    n = len(s)
    return (n >= 3 and _is_cons(s, n - 3) and not _is_cons(s, n - 2)
            and _is_cons(s, n - 1) and s[-1] not in "wxy")


# Suffix rules of steps 2, 3 and 4 of the 1980 paper, as (suffix, replacement).
_STEP2 = (("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
          ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"),
          ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
          ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
          ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"))
_STEP3 = (("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
          ("ical", "ic"), ("ful", ""), ("ness", ""))
_STEP4 = ("al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
          "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize")


def _longest(word: str, suffixes):
    best = None
    for item in suffixes:
        suf = item[0] if isinstance(item, tuple) else item
        if word.endswith(suf) and (best is None or len(suf) > len(best[0])):
            best = (suf, item[1] if isinstance(item, tuple) else "")
    return best


_MEMO: dict[str, str] = {}
_MEMO_LIMIT = 1 << 20


def porter_stem(word: str) -> str:
    """Stem one lowercase word by the original Porter algorithm (memoised)."""
    hit = _MEMO.get(word)
    if hit is None:
        hit = _stem(word)
        if len(_MEMO) < _MEMO_LIMIT:
            _MEMO[word] = hit
    return hit


def _stem(word: str) -> str:
    w = word
    # Step 1a
    if w.endswith("sses") or w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s") and len(w) > 1:
        w = w[:-1]
    # Step 1b
    again = False
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    elif w.endswith("ed"):
        if _has_vowel(w[:-2]):
            w, again = w[:-2], True
    elif w.endswith("ing"):
        if _has_vowel(w[:-3]):
            w, again = w[:-3], True
    if again:
        if w.endswith(("at", "bl", "iz")):
            w += "e"
        elif _double_cons(w) and w[-1] not in "lsz":
            w = w[:-1]
        elif _measure(w) == 1 and _cvc(w):
            w += "e"
    # Step 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    # Steps 2 and 3
    for rules in (_STEP2, _STEP3):
        hit = _longest(w, rules)
        if hit and _measure(w[: -len(hit[0])]) > 0:
            w = w[: -len(hit[0])] + hit[1]
    # Step 4
    hit = _longest(w, _STEP4)
    if hit:
        stem = w[: -len(hit[0])]
        if _measure(stem) > 1 and (hit[0] != "ion" or stem.endswith(("s", "t"))):
            w = stem
    # Step 5a
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    # Step 5b
    if w.endswith("l") and _double_cons(w) and _measure(w) > 1:
        w = w[:-1]
    return w


def _stem_list(arr):
    if arr is None:
        return None
    return [porter_stem(t) if t is not None else None for t in arr]


@F.pandas_udf(T.ArrayType(T.StringType()))
def _stem_arrays(tokens: pd.Series) -> pd.Series:
    return tokens.map(_stem_list)


def stem_tokens(c: Column) -> Column:
    """Porter stems of an array of lowercase tokens, order and repeats kept."""
    return _stem_arrays(c)

"""Text rules written as DuckDB SQL fragments.

These restate the cleaning, sentence and token rules of ``functions.text`` in
DuckDB's dialect, so that reference SQL for the jobs can be composed from
them.  RE2 has no backreferences or lookbehind, hence the per-mark collapse
and the marker-based sentence split.
"""

from __future__ import annotations

from .text import ENGLISH_STOP_WORDS, NON_WS, WS

STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'"
                            for w in sorted(set(ENGLISH_STOP_WORDS))) + "]"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def clean(expr: str) -> str:
    t = f"coalesce(({expr})::VARCHAR, '')"
    t = f"regexp_replace({t}, '(?:http|www){NON_WS}+', '', 'g')"
    t = f"regexp_replace({t}, '{NON_WS}+@{NON_WS}+', '', 'g')"
    t = f"regexp_replace({t}, '{WS}+', ' ', 'g')"
    t = f"trim({t}, ' ')"
    t = f"regexp_replace({t}, '[^A-Za-z0-9 .,!?\\-]', '', 'g')"
    for mark, esc in ((".", "\\."), (",", ","), ("!", "!"), ("?", "\\?"), ("-", "-")):
        t = f"regexp_replace({t}, '{esc}{{2,}}', '{mark}', 'g')"
    return t


def sentences(expr: str) -> str:
    """List of sentences (trimmed, non-empty) of a text."""
    marked = f"regexp_replace(coalesce({expr}, ''), '([.!?]){WS}+', '\\1' || chr(1), 'g')"
    return (f"list_filter(list_transform(string_split({marked}, chr(1)), lambda s: {strip('s')}), "
            f"lambda s: length(s) > 0)")


def word_tokens(expr: str, lowercase: bool = False, stop: bool = True) -> str:
    t = f"coalesce({expr}, '')"
    if lowercase:
        t = f"lower({t})"
    toks = f"regexp_extract_all({t}, '[\\p{{L}}\\p{{N}}]+')"
    if not stop:
        return toks
    return f"list_filter({toks}, lambda x: NOT list_contains({STOP_LIST}, lower(x)))"


def processed_tokens(expr: str) -> str:
    """Tokens of the processed paper table from a raw abstract expression."""
    toks = word_tokens(f"lower({clean(expr)})")
    lem = f"list_transform({toks}, lambda x: regexp_replace(x, '^(.{{2,}})(?:ing|ed|es)$', '\\1'))"
    return f"list_filter({lem}, lambda x: regexp_matches(x, '^[\\p{{L}}\\p{{N}}]{{3,}}$'))"


LABEL_SQL = ("SELECT paper_id, min(category) AS category FROM paper_labels "
             "WHERE category IS NOT NULL GROUP BY paper_id")

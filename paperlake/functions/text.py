"""Column expressions for text: cleaning, sentence splitting and tokens.

Everything here builds native Spark expressions (regexes and higher-order
functions), so the work stays inside whole-stage code generation and never
leaves the JVM.  The regexes are written so that Java's engine and RE2 read
them the same way, which lets the same pattern strings feed reference SQL.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts: ASCII controls 9-13, the file,
# group, record and unit separators 28-31, space, next line, no-break space and
# the Unicode space separators.  Java's and RE2's \s are ASCII-only.
WS = (r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
      r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
NON_WS = "[^" + WS[1:]

# Characters of a cleaned text. Java's engine looks single characters up in a table, but tries ranges one after another.
CLEAN_CHARACTERS = string.ascii_letters + string.digits + r" .,!?\-"

# Letters and digits in any script.
ALNUM_RUN = r"[\p{L}\p{N}]+"

# Spark's default English stop-word list (StopWordsRemover, "english"), in its
# own order.  Stored here so that reference SQL can use the very same list.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his "
    "himself she her hers herself it its itself they them their theirs themselves what "
    "which who whom this that these those am is are was were be been being have has had "
    "having do does did doing a an the and but if or because as until while of at by for "
    "with about against between into through during before after above below to from up "
    "down in out on off over under again further then once here there when where why how "
    "all any both each few more most other some such no nor not only own same so than too "
    "very s t can will just don should now i'll you'll he'll she'll we'll they'll i'd "
    "you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've "
    "you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't "
    "won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's how's "
    "let's ought that's there's what's when's where's who's why's would"
).split()


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware, like str.strip())."""
    return F.regexp_replace(c, f"^{WS}+|{WS}+$", "")


def clean_text(c: Column) -> Column:
    """Cleaned text: links, addresses, special characters and repeated marks removed.

    In order: delete ``http``/``www`` with the non-space run after it; delete
    non-space runs holding an ``@`` between two characters; collapse white
    space to one space; strip; keep only ASCII letters, digits, spaces and
    ``. , ! ? -``; collapse a run of one repeated mark to one.  Null gives ''.
    """
    text = F.coalesce(c.cast("string"), F.lit(""))
    t = F.regexp_replace(text, f"(?:http|www){NON_WS}+", "")
    # A run without an address is matched too and put back, else each of its characters would be tried as a start.
    without = F.regexp_replace(t, f"{NON_WS}+@{NON_WS}+|({NON_WS}+)", "$1")
    t = F.when(F.contains(text, F.lit("@")), without).otherwise(t)
    t = F.regexp_replace(t, f"{WS}+", " ")
    t = F.btrim(t, F.lit(" "))
    t = F.regexp_replace(t, f"[^{CLEAN_CHARACTERS}]", "")
    return F.regexp_replace(t, r"([.,!?\-])\1+", "$1")


def sentence_pieces(c: Column, min_len: int = 0) -> Column:
    """Sentences of a text, in order, marks kept.

    A sentence ends after a run of ``. ! ?`` followed by white space or the
    end of the text.  Pieces are trimmed; empty pieces and pieces shorter than
    ``min_len`` are dropped.  Null or empty text gives an empty array.
    """
    t = F.coalesce(c, F.lit(""))
    parts = F.split(t, f"(?<=[.!?]){WS}+")
    parts = F.transform(parts, strip_ws)
    keep_len = max(int(min_len), 1)
    return F.filter(parts, lambda s: F.length(s) >= keep_len)


def lowered_stop_words(stopwords=None) -> list[str]:
    """The stop words in lower case, each once."""
    return sorted({w.lower() for w in (ENGLISH_STOP_WORDS if stopwords is None else stopwords)})


def word_tokens(c: Column, stopwords=None, lowercase: bool = False) -> Column:
    """Maximal runs of letters and digits, in order, less stop words.

    A token is dropped if its lowercase form is a lowercased stop word.  Pass
    ``stopwords=[]`` to keep every token.
    """
    t = F.coalesce(c, F.lit(""))
    if lowercase:
        t = F.lower(t)
    toks = F.regexp_extract_all(t, F.lit(ALNUM_RUN), 0)
    if stopwords is not None and len(list(stopwords)) == 0:
        return toks
    # Spark turns a long list of values into a hash set.
    stop = lowered_stop_words(stopwords)
    return F.filter(toks, lambda x: ~F.lower(x).isin(stop))


def whitespace_tokens(c: Column) -> Column:
    """Lowercased text split on runs of white space, empty pieces dropped."""
    t = F.lower(F.coalesce(c, F.lit("")))
    return F.filter(F.split(t, f"{WS}+"), lambda x: F.length(x) > 0)


def suffix_lemma(c: Column) -> Column:
    """Base form of a token by the suffix rule: ``-ing``, ``-ed`` or ``-es``
    removed when at least two characters are left."""
    return F.regexp_replace(c, r"^(.{2,})(?:ing|ed|es)$", "$1")


def padded(words: Column) -> Column:
    """Words with one space before and after each, so that a phrase stands in a text exactly when its padded form does."""
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))

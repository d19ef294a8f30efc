"""Column functions that clean review text.

Every function maps a string Column to a string Column (or array of strings)
with JVM-side regular expressions only, so whole-stage code generation keeps
the work inside the scan. Null input gives null output.

The ``*_sql`` helpers return the same rule as DuckDB SQL text; the query
modules use them to state reference SQL for their own tests.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML blocks removed with their contents, then any remaining tag.
COMMENT_RE = r"(?s)<!--.*?-->"
SCRIPT_RE = r"(?is)<script\b[^>]*>.*?</script\s*>"
STYLE_RE = r"(?is)<style\b[^>]*>.*?</style\s*>"
TAG_RE = r"<[a-zA-Z/!?][^>]*>"
# Named entities decoded before numeric ones; &amp; is decoded last so that
# an escaped entity such as "&amp;lt;" is decoded exactly once.
NAMED_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&nbsp;", "\u00a0")]
NUMERIC_ENTITY_RE = r"&#([0-9]{1,7}|[xX][0-9a-fA-F]{1,6});"
# Unicode white space (the White_Space property) plus the separators U+001C..U+001F.
WHITESPACE_RUN_RE = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)
# A word-model token: a letter followed by letters or apostrophes, on word boundaries.
WORD_TOKEN_RE = r"\b[a-zA-Z][a-zA-Z']+\b"


def _decode_numeric_entities(t: Column) -> Column:
    pieces = F.split(t, NUMERIC_ENTITY_RE, -1)
    codes = F.regexp_extract_all(t, F.lit(NUMERIC_ENTITY_RE), 1)

    def char(code: Column) -> Column:
        digits = F.when(F.lower(F.substring(code, 1, 1)) == "x", F.substring(code, 2, 8)).otherwise(F.conv(code, 10, 16))
        point = F.lpad(F.upper(digits), 8, "0")
        # Numbers that are no Unicode character stay as written; "&" waits for the last step.
        no_char = (point > "0010FFFF") | point.between("0000D800", "0000DFFF")
        return (F.when(no_char, F.concat(F.lit("&#"), code, F.lit(";"))).when(point == "00000026", "&amp;")
                .otherwise(F.decode(F.unhex(point), "UTF-32")))

    chars = F.transform(codes, char)
    joined = F.array_join(
        F.zip_with(pieces, F.concat(chars, F.array(F.lit(""))),
                   lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))),
        "",
    )
    return joined


def strip_html(c: Column) -> Column:
    """Visible text of an HTML fragment.

    Comments, scripts and styles go with their contents, every other tag
    becomes one space, and the common named entities plus all numeric
    entities are decoded (``&nbsp;`` to U+00A0).
    """
    t = F.regexp_replace(c, COMMENT_RE, "")
    t = F.regexp_replace(t, SCRIPT_RE, "")
    t = F.regexp_replace(t, STYLE_RE, "")
    t = F.regexp_replace(t, TAG_RE, " ")
    for name, char in NAMED_ENTITIES:
        t = F.replace(t, F.lit(name), F.lit(char))
    # No step above adds a "#", so the text as given tells cheaply whether there may be numeric entities.
    t = F.when(c.contains("#"), _decode_numeric_entities(t)).otherwise(t)
    return F.replace(t, F.lit("&amp;"), F.lit("&"))


def clean_letters(c: Column) -> Column:
    """Letters-only lower-case text: anything outside ASCII a-z/A-Z becomes a space."""
    t = F.regexp_replace(strip_html(c), r"[^a-zA-Z]+", " ")
    return F.trim(F.regexp_replace(F.lower(t), r" +", " "))


def normalize_words(c: Column) -> Column:
    """Word-model text: lower-cased first, then only a-z and apostrophes kept."""
    t = F.regexp_replace(F.lower(strip_html(c)), r"[^a-z']+", " ")
    return F.trim(F.regexp_replace(t, r" +", " "))


def normalize_chars(c: Column) -> Column:
    """Character-model text: lower-cased, white-space runs collapsed, all else kept."""
    return F.trim(F.regexp_replace(F.lower(strip_html(c)), WHITESPACE_RUN_RE, " "))


def split_words(c: Column) -> Column:
    """Space-separated non-empty pieces; null or empty text gives an empty array."""
    return F.coalesce(F.filter(F.split(c, " "), lambda w: w != ""), F.array().cast("array<string>"))


def tokenize(c: Column) -> Column:
    """Tokens of the word-model form, in text order, keeping one-letter tokens and repeats."""
    return split_words(normalize_words(c))


def word_count(clean: Column) -> Column:
    return F.size(split_words(clean)).cast("int")


def char_count(clean: Column) -> Column:
    return F.coalesce(F.length(clean), F.lit(0)).cast("int")


def word_tokens(clean: Column, pattern: str = WORD_TOKEN_RE) -> Column:
    """Left-to-right regex matches of ``pattern`` in already normalised text."""
    return F.coalesce(F.regexp_extract_all(clean, F.lit(pattern), 0), F.array().cast("array<string>"))


def with_bigrams(tokens: Column) -> Column:
    """Tokens followed by adjacent pairs joined by one space.

    ``tokens`` should be a column reference (not an expression), because the
    pair lambda reads it once per element.
    """
    pairs = F.filter(
        F.transform(tokens, lambda x, i: F.concat(x, F.lit(" "), F.get(tokens, i + 1))),
        lambda p: p.isNotNull(),
    )
    return F.concat(tokens, pairs)


def char_terms(clean: Column, min_n: int = 3, max_n: int = 5) -> Column:
    """Character n-grams within space-padded words (grams never cross words).

    For each word w the padded form is ' ' + w + ' ', and its grams are all
    substrings of length min_n..min(max_n, len) counted in code points.
    """
    words = split_words(clean)

    def grams(w):
        p = F.concat(F.lit(" "), w, F.lit(" "))
        n_len = F.length(p)
        return F.flatten(
            F.transform(
                F.sequence(F.lit(min_n), F.least(F.lit(max_n), n_len)),
                lambda n: F.transform(F.sequence(F.lit(1), n_len - n + 1), lambda i: F.substring(p, i, n)),
            )
        )

    return F.flatten(F.transform(words, grams))


# ---- the same rules as DuckDB SQL text, for reference queries --------------------------


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def strip_html_sql(x: str) -> str:
    t = f"regexp_replace({x}, {_sql_str(COMMENT_RE)}, '', 'g')"
    t = f"regexp_replace({t}, {_sql_str(SCRIPT_RE)}, '', 'g')"
    t = f"regexp_replace({t}, {_sql_str(STYLE_RE)}, '', 'g')"
    t = f"regexp_replace({t}, {_sql_str(TAG_RE)}, ' ', 'g')"
    for name, char in NAMED_ENTITIES:
        t = f"replace({t}, {_sql_str(name)}, {_sql_str(char)})"
    pat = _sql_str(NUMERIC_ENTITY_RE)
    code = ("CASE WHEN lower(g[1]) = 'x' THEN ('0x' || g[2:])::INTEGER ELSE g::INTEGER END")
    char = (f"CASE WHEN {code} = 38 THEN '&amp;' WHEN {code} > 1114111 OR {code} BETWEEN 55296 AND 57343 THEN '&#' || g || ';' "
            f"ELSE chr({code}) END")
    t = (
        f"(SELECT CASE WHEN s LIKE '%&#%' THEN array_to_string(list_transform(list_zip(string_split_regex(s, {pat}), "
        f"list_append(list_transform(regexp_extract_all(s, {pat}, 1), lambda g: {char}), '')), "
        f"lambda z: z[1] || coalesce(z[2], '')), '') ELSE s END FROM (SELECT {t} AS s))"
    )
    return f"replace({t}, '&amp;', '&')"


def clean_letters_sql(x: str) -> str:
    t = f"lower(regexp_replace({strip_html_sql(x)}, '[^a-zA-Z]+', ' ', 'g'))"
    return f"trim(regexp_replace({t}, ' +', ' ', 'g'), ' ')"


def normalize_words_sql(x: str) -> str:
    t = f"regexp_replace(lower({strip_html_sql(x)}), '[^a-z'']+', ' ', 'g')"
    return f"trim(regexp_replace({t}, ' +', ' ', 'g'), ' ')"


def normalize_chars_sql(x: str) -> str:
    return f"trim(regexp_replace(lower({strip_html_sql(x)}), {_sql_str(WHITESPACE_RUN_RE)}, ' ', 'g'), ' ')"

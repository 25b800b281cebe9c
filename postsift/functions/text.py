"""Text rules as Column expressions.

Every function here takes and returns a Column and stays inside the JVM, so a
chain of them collapses into one projection with whole-stage code generation.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

ITEM_OPEN = "<li>"
ITEM_CLOSE = "</li>"
# The two token markers of cleaning: a token holding the six literal characters
# u202f (an escaped narrow no-break space) or the text http.
U202F_MARK = "u202f"
URL_MARK = "http"
URL_TOKEN = "URL"

# A word: a maximal run of Unicode letters, decimal digits and underscore.
WORD_PATTERN = r"[\p{L}\p{Nd}_]+"
# White space as Python's str.isspace() sees it (ASCII controls, Zs, line and
# paragraph separators), written out so that the same class works in Java and RE2.
WHITE_SPACE_CLASS = (r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                     r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
NON_SPACE_RUN = f"[^{WHITE_SPACE_CLASS}]+"

# Markup removal, applied in this order.
SCRIPT_STYLE_PATTERN = r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>"
COMMENT_PATTERN = r"(?s)<!--.*?-->"
TAG_PATTERN = r"<[A-Za-z/!][^>]*>"
ANY_TAG_PATTERN = r"<[^>]*>"

# A character reference at the start of the text after an '&':
# decimal or hex (semicolon optional) or a name followed by a semicolon.
CHAR_REF_PATTERN = r"^(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*;)"


def _entity_map() -> Column:
    """All named character references of HTML 5, as one constant; the most frequent come first."""
    names = {name: html5[f"{name};"] for name in ("amp", "lt", "gt", "quot", "nbsp")}
    names |= {name[:-1]: text for name, text in html5.items() if name.endswith(";")}
    return F.from_json(F.lit(json.dumps(names)), "map<string,string>")


def _control_map() -> Column:
    """Code points 128 to 159 stand for the characters of Windows-1252, as browsers read them."""
    pairs = [(n, bytes([n]).decode("cp1252", "ignore")) for n in range(128, 160)]
    return F.create_map(*[F.lit(v).cast("bigint") for n, c in pairs if c for v in (n, ord(c))])


def once(c: Column, rule: Callable[[Column], Column]) -> Column:
    """rule(c), with c computed once however often the rule names it.

    Spark puts a copy of c in each of those places and, inside functions on arrays,
    computes every copy: a chain of such rules would read a text many times.
    """
    return F.element_at(F.transform(F.array(c), rule), 1)


def clean_description(c: Column) -> Column:
    """The six cleaning rules of a posting description, in order.

    1. '<li> ' -> '<li>' and ' </li>' -> '</li>' (one space each, all occurrences);
    2. '.' before '</li>' when the character before it is a-z;
    3. '</li>' -> ' </li>';
    4. every backslash deleted;
    5.+6. split on single spaces, a token holding 'u202f' has each occurrence
       replaced by a space, otherwise a token holding 'http' becomes 'URL'.
    Null stays null. The token step only runs where a marker occurs, which gives
    the same result as running it everywhere.
    """
    s = F.replace(c, F.lit(ITEM_OPEN + " "), F.lit(ITEM_OPEN))
    s = F.replace(s, F.lit(" " + ITEM_CLOSE), F.lit(ITEM_CLOSE))
    s = F.regexp_replace(s, r"([a-z])</li>", "$1.</li>")
    s = F.replace(s, F.lit(ITEM_CLOSE), F.lit(" " + ITEM_CLOSE))
    s = F.replace(s, F.lit("\\"), F.lit(""))

    def token(t: Column) -> Column:
        return F.when(t.contains(U202F_MARK), F.replace(t, F.lit(U202F_MARK), F.lit(" "))) \
            .when(t.contains(URL_MARK), F.lit(URL_TOKEN)).otherwise(t)

    return once(s, lambda s: F.when(s.contains(U202F_MARK) | s.contains(URL_MARK),
                                    F.array_join(F.transform(F.split(s, " ", -1), token), " ")).otherwise(s))


def decode_char_refs(c: Column) -> Column:
    """Decode HTML character references: named, decimal and hexadecimal.

    Code points that are not characters (0, surrogates, above U+10FFFF) become
    U+FFFD. Only texts holding '&' are touched.
    """
    entities, controls = _entity_map(), _control_map()

    def char(body: Column) -> Column:
        """What a reference without its semicolon stands for; null for unknown names."""
        is_hex = body.startswith("#x") | body.startswith("#X")
        is_dec = body.startswith("#") & ~is_hex
        hex_digits = F.substring(body, 3, 64)
        dec_digits = F.substring(body, 2, 64)
        # Longer digit strings are beyond U+10FFFF anyway; they map to U+FFFD.
        number = F.when(is_hex & (F.length(hex_digits) <= 8), F.conv(hex_digits, 16, 10).cast("bigint")) \
            .when(is_dec & (F.length(dec_digits) <= 10), dec_digits.cast("bigint"))
        valid = number.isNotNull() & (number > 0) & (number <= 0x10FFFF) & ~number.between(0xD800, 0xDFFF)
        code = F.when(valid, F.coalesce(F.try_element_at(controls, number), number)).otherwise(F.lit(0xFFFD))
        # UTF-32 behind an explicit big-endian byte-order mark, so that U+FEFF
        # itself is read as a character and not taken for the mark.
        decoded = F.decode(F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code), 8, "0"))), "UTF-32")
        return F.when(is_hex | is_dec, decoded).otherwise(F.try_element_at(entities, body))

    def piece(p: Column, i: Column) -> Column:
        """A piece that followed an '&', as all but the first did."""
        known = once(F.regexp_extract(p, CHAR_REF_PATTERN, 1), lambda ref: F.when(
            F.length(ref) > 0, F.concat(once(F.regexp_replace(ref, ";$", ""), char), p.substr(F.length(ref) + 1, F.lit(1 << 30)))))
        return F.when(i == 0, p).otherwise(F.coalesce(known, F.concat(F.lit("&"), p)))

    return once(c, lambda c: F.when(c.contains("&"), F.array_join(F.transform(F.split(c, "&", -1), piece), "")).otherwise(c))


def strip_html(c: Column) -> Column:
    """Plain text of an HTML string.

    Script and style elements go with their content (tag names in any case),
    then comments, then every other tag ('<' followed by a letter, '/' or '!' up
    to the next '>'); nothing is inserted. Character references are decoded last.
    White space is kept as it is; null stays null.
    """
    s = F.regexp_replace(c, SCRIPT_STYLE_PATTERN, "")
    s = F.regexp_replace(s, COMMENT_PATTERN, "")
    s = F.regexp_replace(s, TAG_PATTERN, "")
    return decode_char_refs(s)


def words(c: Column) -> Column:
    """Lower-cased words of a text: runs of Unicode letters, digits and '_'.

    A null text has no words (empty array).
    """
    found = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(WORD_PATTERN), 0)
    return F.transform(found, lambda w: F.lower(w))


def split_items(c: Column) -> Column:
    """Pieces of a text split on the exact marker '<li>'; piece 0 precedes the first."""
    return F.split(c, ITEM_OPEN, -1)


def count_non_space_runs(c: Column) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.size(F.regexp_extract_all(c, F.lit(NON_SPACE_RUN), 0))


def remove_tags(c: Column) -> Column:
    """Delete every '<...>' tag."""
    return F.regexp_replace(c, ANY_TAG_PATTERN, "")


def space_tokens(c: Column) -> Column:
    """Tokens of a text split on single spaces, empty tokens kept."""
    return F.split(c, " ", -1)


def count_tokens_containing(c: Column, mark: str) -> Column:
    """Number of single-space tokens that contain `mark` (0 for null text)."""
    return F.coalesce(F.size(F.filter(space_tokens(c), lambda t: t.contains(mark))), F.lit(0))

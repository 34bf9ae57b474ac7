"""Tokens of an item's title and body, computed with JVM-side expressions.

An item's text is HTML.  Tokens come from: every tag (``<`` to the next ``>``)
replaced by a space, HTML entities decoded, the result lower-cased, and then
every maximal match of ``[a-z0-9]+[+#]*`` in order, so ``c++``, ``c#`` and
``f#`` survive as tokens while ``javascript`` never matches ``java``.
Title and body are tokenized separately and their tokens concatenated, so a
stray ``<`` in a title cannot swallow the start of the body.
"""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column, functions as F

TOKEN_PATTERN = "[a-z0-9]+[+#]*"
TAG_PATTERN = "<[^>]*>"

# What tokenization sees of each named entity: ASCII characters as they are, all
# others as a space, since they cannot be part of a token.  Lower-casing first keeps
# the two that have an ASCII lower-case form.
_SEEN = {name: "".join(c if ord(c) < 128 else " " for c in value.lower()) for name, value in html5.items()}
_ASCII_NAMES = {name: seen for name, seen in _SEEN.items() if seen.strip(" ")}
# One text to search in, since a list of two thousand literals takes seconds to plan.
_SPACE_NAMES = " " + " ".join(sorted(_SEEN.keys() - _ASCII_NAMES.keys())) + " "
# Older names are also recognised without a closing semicolon, the longest first.
_OPEN_NAMES = "^(" + "|".join(sorted((n for n in _SEEN if not n.endswith(";")), key=len, reverse=True)) + ")"

_NUMERIC = "^(#(?:[0-9]+|[xX][0-9a-fA-F]+);?)"
_BEYOND_UNICODE = 0x110000


def _number(piece: Column) -> Column:
    """Code point of a numeric entity at the start of ``piece``, else NULL."""
    decimal = F.regexp_extract(piece, "^#0*([0-9]+)", 1)
    hexadecimal = F.regexp_extract(piece, "^#[xX]0*([0-9a-fA-F]+)", 1)
    return (F.when(F.length(decimal) > 7, F.lit(_BEYOND_UNICODE)).when(decimal != "", decimal.try_cast("int"))
            .when(F.length(hexadecimal) > 6, F.lit(_BEYOND_UNICODE))
            .when(hexadecimal != "", F.conv(hexadecimal, 16, 10).try_cast("int")))


def _character(code: Column) -> Column:
    """What tokenization sees of a code point; HTML drops control and non-characters."""
    dropped = (code.between(1, 8) | (code == 11) | code.between(14, 31) | (code == 127) | code.between(0xFDD0, 0xFDEF)
               | ((code < _BEYOND_UNICODE) & (code.bitwiseAND(F.lit(0xFFFE)) == 0xFFFE)))
    return (F.when(dropped, F.lit("")).when(code.between(1, 127), F.chr(code))
            .when(code == 0x212A, F.lit("k")).when(code == 0x130, F.lit("i ")).otherwise(F.lit(" ")))


def _decode_piece(piece: Column) -> Column:
    """Decode the entity at the start of the text that followed an '&'."""
    known = F.create_map(*(F.lit(x) for pair in _ASCII_NAMES.items() for x in pair))
    closed = F.regexp_extract(piece, "^([A-Za-z][A-Za-z0-9]*;)", 1)
    opened = F.regexp_extract(piece, _OPEN_NAMES, 1)

    def seen(name: Column) -> Column:
        return F.coalesce(F.try_element_at(known, name), F.when(F.contains(F.lit(_SPACE_NAMES), F.concat(F.lit(" "), name, F.lit(" "))), F.lit(" ")))

    def rest(head: Column) -> Column:
        return F.substring(piece, F.length(head) + 1, F.length(piece))

    def once(value: Column, use) -> Column:
        """``use`` applied to ``value``, which is then computed a single time."""
        return F.element_at(F.transform(F.array(value), use), 1)

    number = F.concat(once(_number(piece), _character), rest(F.regexp_extract(piece, _NUMERIC, 1)))
    name = F.coalesce(*(once(head, lambda h: F.concat(seen(h), rest(h))) for head in (closed, opened)))
    return F.coalesce(F.when(piece.rlike("^#[xX]?[0-9a-fA-F]") & _number(piece).isNotNull(), number),
                      F.when(piece.rlike("^[A-Za-z]"), name), F.concat(F.lit("&"), piece))


def decode_entities(s: Column) -> Column:
    """Decode HTML entities, one pass, as far as tokenization needs.

    All names and numbers that HTML defines are recognised.  Those for ASCII
    characters become those characters, others a space; unknown names stay as text.
    Strings without '&' skip the work.
    """
    parts = F.split(s, "&", -1)
    decoded = F.transform(parts, lambda p, i: F.when(i == 0, p).otherwise(_decode_piece(p)))
    return F.when(F.instr(s, "&") > 0, F.array_join(decoded, "")).otherwise(s)


def strip_tags(s: Column) -> Column:
    """Each tag (from < to the next >) replaced by a space."""
    return F.regexp_replace(s, TAG_PATTERN, " ")


def normalized_text(s: Column) -> Column:
    """Tags replaced by spaces, entities decoded, lower-cased."""
    return F.lower(decode_entities(strip_tags(s)))


def text_tokens(s: Column) -> Column:
    """Tokens of one HTML string; an empty array for NULL."""
    return F.coalesce(
        F.regexp_extract_all(normalized_text(s), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def item_tokens(title: Column, text: Column) -> Column:
    """Tokens of an item: its title's, then its body's."""
    return F.concat(text_tokens(title), text_tokens(text))


def normalize_term(term: Column) -> Column:
    """A tracked term or alias as it is matched against tokens."""
    return F.lower(F.trim(term))


def is_single_token(term: Column) -> Column:
    """True when the normalized term is exactly one token."""
    return term.rlike(f"^{TOKEN_PATTERN}$")

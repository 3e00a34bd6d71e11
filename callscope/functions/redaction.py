"""Redaction of personal data and secrets, and text previews.

Each rule rewrites the previous rule's output, so the order matters and the
rules cannot be merged into one alternation.  Every rule replaces all leftmost,
non-overlapping, greedy matches.  All work is ``regexp_replace`` inside the
JVM, so it stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the rules understand it: ASCII space and controls plus the
# Unicode space separators, line and paragraph separators and the BOM.
WHITE_SPACE = r"\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}"
# One optional separator between phone number groups.
SEPARATOR = rf"[.{WHITE_SPACE}-]?"
# Word boundary over ASCII word characters only (a letter such as 'é' is not one; Java's \w holds just these).
_WORD = r"\w"
BOUNDARY = rf"(?:(?<={_WORD})(?!{_WORD})|(?<!{_WORD})(?={_WORD}))"

# The six server rules, in the order they are applied: (tag, pattern).
# An address starts where a run of its characters does, so a long word is read once.
EMAIL = ("[EMAIL]", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")
PHONE = ("[PHONE]", rf"(?:\+?1{SEPARATOR})?\(?[0-9]{{3}}\)?{SEPARATOR}[0-9]{{3}}{SEPARATOR}[0-9]{{4}}")
CARD = ("[CARD]", rf"{BOUNDARY}(?:[0-9][ -]?){{13,16}}{BOUNDARY}")
SSN = ("[SSN]", rf"{BOUNDARY}[0-9]{{3}}-?[0-9]{{2}}-?[0-9]{{4}}{BOUNDARY}")
IP = ("[IP]", rf"{BOUNDARY}(?:[0-9]{{1,3}}\.){{3}}[0-9]{{1,3}}{BOUNDARY}")
TOKEN = ("[TOKEN]", rf"{BOUNDARY}(?:sk-|pk-|Bearer[{WHITE_SPACE}]+)?[\w-]{{32,}}{BOUNDARY}")

PROFILES = {
    # Server-side rules applied at ingest and to chat previews.
    "server": (EMAIL, PHONE, CARD, SSN, IP, TOKEN),
    # The client wrapper's lighter rule set: email, phone and SSN only.
    "client": (EMAIL, PHONE, SSN),
}

# All rules but EMAIL and TOKEN find numbers. Tried only where one can begin, they pass over other characters at once.
NUMBER_START = "(?=[0-9+(])"

PREVIEW_LENGTH = 200
ELLIPSIS = "…"


def _apply(text: Column, rule: tuple[str, str]) -> Column:
    tag, pattern = rule
    if rule not in (EMAIL, TOKEN):
        pattern = NUMBER_START + pattern
    replaced = F.regexp_replace(text, F.lit(pattern), F.lit(tag))
    if rule is EMAIL:
        # Most texts hold no '@' and need no match.
        return F.when(F.contains(text, F.lit("@")), replaced).otherwise(text)
    return replaced


def redact(text: Column, profile: str = "server") -> Column:
    """Apply a profile's rules in order; NULL stays NULL, empty stays empty.

    Most texts hold nothing to redact: one look at them replaces a pass per rule.
    """
    out = text
    for rule in PROFILES[profile]:
        out = _apply(out, rule)
    # Rewriting also mends texts that are not valid UTF-8.
    return F.when(F.is_valid_utf8(text) & ~has_pii(text, profile), text).otherwise(out)


def has_pii(text: Column, profile: str = "server") -> Column:
    """True when ``redact`` would change the text.

    A tag never matches any rule, and a rule that finds nothing leaves the
    text as it was, so the text changes exactly when some rule matches the
    original.  Detection therefore needs no rewriting and no ordering.  What a
    rule cannot do without (a digit, an '@', a word of 32 characters) is quick
    to find, and only texts that hold it are matched against the rule itself.
    """
    rules = PROFILES[profile]
    numbers = "|".join(rule[1] for rule in rules if rule not in (EMAIL, TOKEN))
    hit = F.regexp_like(text, F.lit("[0-9]")) & F.regexp_like(text, F.lit(f"{NUMBER_START}(?:{numbers})"))
    if EMAIL in rules:
        hit = hit | (F.contains(text, F.lit("@")) & F.regexp_like(text, F.lit(EMAIL[1])))
    if TOKEN in rules:
        hit = hit | (F.regexp_like(text, F.lit(r"[\w-]{32}")) & F.regexp_like(text, F.lit(TOKEN[1])))
    return hit


def cut(text: Column, max_len: int = PREVIEW_LENGTH) -> Column:
    """Cut to ``max_len`` code points plus an ellipsis when longer."""
    return F.when(
        F.char_length(text) > max_len,
        F.concat(F.substring(text, 1, max_len), F.lit(ELLIPSIS)),
    ).otherwise(text)


def preview(text: Column, profile: str = "server", max_len: int = PREVIEW_LENGTH) -> Column:
    """Redact first, then cut, so a cut never exposes part of a hidden secret."""
    return cut(redact(text, profile), max_len)

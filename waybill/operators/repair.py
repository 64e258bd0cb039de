"""Repair malformed payloads that are almost valid JSON objects.

The rules only fix unambiguous syntax errors. They never guess a value: if the text is truncated,
the incomplete member is dropped, since ``"amount": 12`` may have been 12.99 or 1200.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    btrim,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    translate,
    when,
)

from waybill.functions import codec, json_text
from waybill.functions.outline import OUTLINE_COLUMN
from waybill.operators.parse import KIND, parse

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_PADDING = r"[\s\p{Z}\p{Cc}\p{Cf}]"


def _replace_outside_strings(text: Column, pattern: str, replacement: str) -> Column:
    """Replace ``pattern`` wherever it starts outside a string; it may capture one group, ``x``."""
    skipped = rf'(?:(?!{pattern.replace("(?<x>", "(?:")})(?:{_STRING}|[^"]))*+'
    return regexp_replace(text, rf"(?s)\G({skipped}){pattern}", f"$1{replacement}")


def _rewrite_tokens(
    text: Column, pattern: str, skip_pattern: str, transform: Callable[[Column], Column]
) -> Column:
    """Tokenize with both patterns, and apply ``transform`` to the tokens that match ``pattern``."""
    tokens = regexp_extract_all(text, lit(f"(?s){pattern}|{skip_pattern}"), 0)

    def rewrite_token(token: Column) -> Column:
        return when(token.rlike(rf"(?s)\A{pattern}"), transform(token)).otherwise(token)

    return array_join(F.transform(tokens, rewrite_token), "")


def _strip_padding(text: Column) -> Column:
    return regexp_replace(text, rf"\A{_PADDING}++|(?<=\}}){_PADDING}++\z", "")


def _fix_single_quotes(text: Column) -> Column:
    def requote(token: Column) -> Column:
        unescaped = regexp_replace(
            json_text.inner(token), r"""(\\\\)|\\(['"])""", "$1$2"
        )
        return json_text.concat('"', json_text.replace(unescaped, '"', r"\""), '"')

    single_quoted = r"'(?:[^'\\]++|\\.)*+'"
    return _rewrite_tokens(
        text, single_quoted, rf"""{_STRING}|".*+|'?[^"']*+""", requote
    )


def _escape_trailing_backslashes(text: Column) -> Column:
    """Escape a backslash before a string's closing quote, as at the end of a Windows path."""
    member_end = r'[\s}\]]*+(?:(?<=\})\z|,\s*+"\w[^"\\]*+"\s*+:)'
    return _replace_outside_strings(
        text, rf'(?<x>"(?:[^"\\]++|\\[^"])*+\\)"(?={member_end})', r'${x}\\"'
    )


def _strip_comments(text: Column) -> Column:
    return _replace_outside_strings(text, r"(?://[^\n]*+|/\*.*?(?:\*/|\z))", "")


def _quote_bare_keys(text: Column) -> Column:
    return _replace_outside_strings(
        text, r"(?<=[{,])\s*+(?<x>[A-Za-z_]\w*+)\s*+:", '"${x}":'
    )


def _convert_python_literals(text: Column) -> Column:
    for word, literal in (
        ("True", "true"),
        ("False", "false"),
        ("None", "null"),
        ("nan", "NaN"),
    ):
        text = _replace_outside_strings(text, rf"\b{word}\b", literal)
    return text


def _normalize_numbers(text: Column) -> Column:
    unpadded = _replace_outside_strings(
        text, r"(?<=[\s:,\[])(?:\+|(?<x>-?)0)0*(?=\d|Infinity)", "${x}"
    )
    zero_prefixed = _replace_outside_strings(
        unpadded, r"(?<=[\s:,\[])(?<x>-?)\.(?=\d)", "${x}0."
    )
    return _replace_outside_strings(
        zero_prefixed, r"(?<=\d)\.(?=[eE]|\s*+[,}\]])", ".0"
    )


def _escape_stray_backslashes(text: Column) -> Column:
    valid_prefix = r'(?:[^\\]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
    return regexp_replace(text, rf"\G({valid_prefix})\\", r"$1\\\\")


def _escape_control_characters(text: Column) -> Column:
    # Normalize whitespace between tokens first, so remaining tabs and newlines are inside strings.
    normalized = _replace_outside_strings(text, r"[\t\n\r]", " ")
    escaped = _rewrite_tokens(
        normalized,
        r"[\x00-\x1f]",
        r"[^\x00-\x1f]++",
        lambda c: format_string(r"\u%04x", F.ascii(c)),
    )
    return when(escaped == normalized, text).otherwise(escaped)


def _strip_trailing_commas(text: Column) -> Column:
    return _replace_outside_strings(text, r"(?:,(?=\s*+[}\]])|(?<=\}),\s*+\z)", "")


def _close_truncated_json(text: Column) -> Column:
    """Close any open brackets, dropping only an incomplete trailing member."""
    complete_items = rf'(?s)\A(?=\{{)(?:(?:{_STRING}|[^",}}\]])*+[,}}\]])*+'
    incomplete_item = (
        rf"(?:[\s{{\[]|{_STRING}\s*+:)*+"
        rf"""(?:{_STRING}\s*+|"(?:[^"\\]++|\\.?)*+|'[^']*+|[\w.+-]*+)\z"""
    )
    # Mask each string as "s", and an unterminated one as "?", to leave only the structure.
    masked = regexp_replace(regexp_replace(text, f"(?s){_STRING}", "s"), '(?s)".*', "?")
    final_value = r"\s*+(?:s|true|false|null|NaN|-?Infinity|-?[\d.eE+-]++\s)\s*+\z"
    closers = _missing_closing_brackets(masked)
    ends_with_element = closers.startswith("]") & masked.rlike(rf"[\[,]{final_value}")
    prefix = regexp_extract(text, complete_items, 0)
    prefix_closers = _missing_closing_brackets(
        regexp_replace(prefix, f"(?s){_STRING}", "")
    )
    return (
        when(closers == "", text)
        .when(
            ends_with_element | masked.rlike(f":{final_value}"), concat(text, closers)
        )
        .when(~text.rlike(complete_items + incomplete_item), text)
        .otherwise(concat(btrim(prefix, lit(",")), prefix_closers))
    )


def _missing_closing_brackets(masked: Column) -> Column:
    """Return the missing closing brackets, innermost first, for text without string literals."""
    return aggregate(
        regexp_extract_all(masked, lit(r"[{}\[\]]"), 0),
        lit(""),
        lambda stack, bracket: when(
            bracket.isin("{", "["), concat(translate(bracket, "{[", "}]"), stack)
        ).otherwise(substr(stack, lit(2))),
    )


# Rules are applied in this order.
RULES: dict[str, Callable[[Column], Column]] = {
    "padding": _strip_padding,
    "final_backslashes": _escape_trailing_backslashes,
    "single_quotes": _fix_single_quotes,
    "comments": _strip_comments,
    "bare_keys": _quote_bare_keys,
    "python_literals": _convert_python_literals,
    "number_spelling": _normalize_numbers,
    "trailing_commas": _strip_trailing_commas,
    "cut_off": _close_truncated_json,
    "stray_backslashes": _escape_stray_backslashes,
    "control_characters": _escape_control_characters,
}


def repair(records: DataFrame) -> DataFrame:
    """Return the malformed records, parsed as objects where the repair succeeds.

    ``repaired`` flags success, in which case ``repairs`` lists the ``RULES`` that changed the
    text. Other records stay malformed, and ``payload`` is never modified.
    """
    malformed = parse(records).where(col(KIND) == "malformed")
    steps = ["payload", *(f"_after_{name}" for name in RULES)]
    applied = []
    for before, after, (name, rule) in zip(steps, steps[1:], RULES.items()):
        malformed = malformed.withColumn(after, rule(col(before)))
        applied.append(when(col(before) != col(after), name))
    rewritten = malformed.withColumn("repairs", concat_ws(",", *applied)).drop(
        *steps[1:-1]
    )
    is_repaired = col("_mended.kind") == "object"
    result_columns = {
        KIND: when(is_repaired, "object").otherwise(col(KIND)),
        OUTLINE_COLUMN: when(is_repaired, col("_mended.outline")),
        "repaired": is_repaired,
        "repairs": when(is_repaired, col("repairs")),
    }
    reparsed = rewritten.withColumn("_mended", codec.read(steps[-1]))
    return reparsed.withColumns(result_columns).drop("_mended", steps[-1])

"""Parse, encode and decode URLs.

Logged URLs contain unescaped spaces and malformed escapes that `parse_url` rejects, so they are split on delimiters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparklane.functions.text import split_part

_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def extract_host(url: Column | str) -> Column:
    """Extract the host between the second and third slashes. Returns null if there are fewer than two slashes."""
    return split_part(url, "/", 2)


def _parameters(url: Column | str) -> Column:
    """Extract the query string, up to any second '?', and prepend '&' so that every parameter starts with one."""
    return F.concat(F.lit("&"), F.split_part(url, F.lit("?"), F.lit(2)))


def extract_parameter_names(url: Column | str) -> Column:
    """Extract the query parameter names that are followed by '='."""
    return F.regexp_extract_all(_parameters(url), F.lit("&([^&=]*)="))


def extract_parameter_value(url: Column | str, name: Column | str) -> Column:
    """Return the raw value of the first matching parameter, up to any further '=', or an empty string if absent."""
    remainder = F.split_part(
        _parameters(url), F.concat(F.lit("&"), name, F.lit("=")), F.lit(2)
    )
    return F.substring_index(F.substring_index(remainder, "&", 1), "=", 1)


def safe_url_decode(text: Column) -> Column:
    """Decode form-encoded text once. Text with malformed or non-UTF-8 escapes is returned unchanged."""
    # The decoder replaces invalid bytes with U+FFFD, so mask existing occurrences to avoid false positives.
    masked = F.regexp_replace(text, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    is_malformed = text.rlike("%(?![0-9A-Fa-f]{2})") | F.try_url_decode(
        masked
    ).contains(_REPLACEMENT_CHARACTER)
    return F.when(is_malformed, text).otherwise(F.try_url_decode(text))


def percent_encode(text: Column) -> Column:
    """Percent-encode every UTF-8 byte except ASCII letters, digits, '_', '.', '-' and '/'."""
    encoded = F.url_encode(text)
    for form_encoded, replacement in (("+", "%20"), ("*", "%2A"), ("%2F", "/")):
        encoded = F.replace(encoded, F.lit(form_encoded), F.lit(replacement))
    return encoded

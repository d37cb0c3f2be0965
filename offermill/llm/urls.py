"""Normalize equivalent URLs to a single canonical form."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures scheme, host with port, path and query. Userinfo and fragment are not captured.
_URL_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
_DEFAULT_PORT_PATTERN = (
    r"^(http://.*?)\.?(?::(?:80)?)?$|^(https://.*?)\.?(?::(?:443)?)?$"
)
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid)(=|$)"
_PERCENT_ESCAPE_PATTERN = "%[0-9A-Fa-f]{2}"
# Percent-encoded unreserved characters: letters, digits and - . _ ~ (RFC 3986).
_UNRESERVED_ESCAPE_PATTERN = "(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def canonical_url(url: Column | str) -> Column:
    """Lowercase scheme and host, normalize escapes, resolve dot segments and sort query parameters.

    Removes default ports, userinfo, fragments, tracking parameters and enclosing angle brackets.
    Values that are not absolute URLs are only trimmed, and nulls are preserved.
    """
    url = F.btrim(url, F.lit("<> \t"))
    scheme, host, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    path = _normalize_percent_encoding(path)
    query = _normalize_percent_encoding(query)
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, F.lit("://"), host)), _DEFAULT_PORT_PATTERN, "$1$2"
    )
    query_params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    sorted_query = F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit(""))
    canonical = F.concat_ws(
        "?", F.concat(origin, _remove_dot_segments(path)), sorted_query
    )
    return F.when(url.rlike(_URL_PATTERN), canonical).otherwise(url)


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(token: Column) -> Column:
        hex_code = F.substring(token, 2, 2)
        suffix = F.substr(token, F.lit(4))
        return (
            F.when(
                token.rlike(_UNRESERVED_ESCAPE_PATTERN),
                F.concat(F.unhex(hex_code).cast("string"), suffix),
            )
            .when(
                token.rlike(f"^{_PERCENT_ESCAPE_PATTERN}"),
                F.concat(F.lit("%"), F.upper(hex_code), suffix),
            )
            .otherwise(token)
        )

    return F.array_join(
        F.transform(F.split(text, f"(?={_PERCENT_ESCAPE_PATTERN})"), normalize_escape),
        "",
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", F.regexp_replace(acc, "/[^/]*$", ""))
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    # A trailing "." or ".." segment refers to a directory, so append a slash.
    segments = F.split(
        F.substr(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), F.lit(2)), "/"
    )
    return F.aggregate(segments, F.lit(""), apply_segment)

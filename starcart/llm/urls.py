"""Normalise URLs that refer to the same resource to a canonical form."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcart.functions import ColumnOrName

_URL_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#]+)([^?#]*)\??([^#]*).*"
)
_DEFAULT_PORT_PATTERN = r"^(http://.*):80$|^(https://.*):443$"
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w+|gclid|fbclid|msclkid)(=|$)"


def canonical_url(url: ColumnOrName) -> Column:
    """Return the URL in canonical form, or null if it is null or not absolute.

    Scheme and host are lower-cased, percent escapes are upper-cased, an empty path becomes ``/``
    and query parameters are sorted. Credentials, default ports, tracking parameters and the
    fragment are removed. The scheme, ``www.`` and trailing slashes are preserved, since they can
    affect the server's response.
    """
    url = F.trim(url)
    origin = F.regexp_replace(
        F.lower(F.regexp_replace(url, _URL_PATTERN, "$1$2")),
        _DEFAULT_PORT_PATTERN,
        "$1$2",
    )
    path = F.regexp_replace(F.regexp_extract(url, _URL_PATTERN, 3), "^$", "/")
    params = F.split(
        _uppercase_percent_escapes(F.regexp_extract(url, _URL_PATTERN, 4)), "&"
    )
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = F.regexp_replace(
        F.array_join(F.sort_array(filtered_params), "&"), "^(?=.)", "?"
    )
    return F.when(
        url.rlike(_URL_PATTERN),
        F.concat(origin, _uppercase_percent_escapes(path), query),
    )


def _uppercase_percent_escapes(text: Column) -> Column:
    def uppercase_hex_digits(part: Column, index: Column) -> Column:
        uppercased = F.concat(
            F.upper(F.substring(part, 1, 2)), F.substr(part, F.lit(3))
        )
        return F.when(
            (index > 0) & part.rlike(r"^\p{XDigit}{2}"), uppercased
        ).otherwise(part)

    return F.array_join(F.transform(F.split(text, "%"), uppercase_hex_digits), "%")

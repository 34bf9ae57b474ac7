"""Host of a link."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def url_host(url: Column) -> Column:
    """Lower-cased host of an http(s) URL, without port and leading ``www.``.

    NULL when the URL does not start with ``http://`` or ``https://`` (any
    case).  The host is the text after ``//`` up to the first ``/``, ``?``,
    ``#`` or the end.
    """
    raw = F.regexp_extract(url, "^(?i)https?://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(F.lower(raw), ":[0-9]*$", ""), "^www\\.", "")
    return F.when(url.rlike("^(?i)https?://"), host)

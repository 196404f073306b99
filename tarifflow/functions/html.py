"""HTML text expressions that need no element structure (JVM-side regex)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarifflow.functions.text import col

# Named entities decoded in page text; '&amp;' goes last so that '&amp;lt;'
# stays '&lt;'.
ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&apos;", "'"),
            ("&nbsp;", " "), ("&amp;", "&"))


def decode_entities(c) -> Column:
    s = col(c)
    for ent, ch in ENTITIES:
        s = F.replace(s, F.lit(ent), F.lit(ch))
    return s


def tag_free_text(body) -> Column:
    """Page text: comments, scripts and styles dropped, each tag replaced by
    a space (so words of adjacent elements stay apart), entities decoded."""
    s = F.regexp_replace(col(body), r"(?s)<!--.*?-->", "")
    s = F.regexp_replace(s, r"(?is)<script\b[^>]*>.*?</script\s*>", "")
    s = F.regexp_replace(s, r"(?is)<style\b[^>]*>.*?</style\s*>", "")
    s = F.regexp_replace(s, r"(?s)<[^>]*>", " ")
    return decode_entities(s)


def url_param(url, name: str) -> Column:
    """Value of query parameter ``name`` in a url, null when absent."""
    return F.nullif(F.regexp_extract(col(url), rf"[?&]{name}=([^&#]*)", 1), F.lit(""))

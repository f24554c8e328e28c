"""MD5 fingerprints of text columns in a chosen character set."""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character sets Spark's encode() accepts without the legacy setting.
SPARK_CHARSETS = {"us-ascii", "iso-8859-1", "utf-8", "utf-16be", "utf-16le", "utf-16", "utf-32"}


def md5_text(col: Column | str, charset: str = "UTF-8") -> Column:
    """Lower-case hex MD5 of the text's bytes in ``charset``.

    An unknown charset raises instead of passing the text through unhashed.
    Charsets outside Spark's standard set (such as GBK) need
    ``spark.sql.legacy.javaCharsets=true`` on the session.
    """
    try:
        codecs.lookup(charset)
    except LookupError as exc:
        raise ValueError(f"unknown charset: {charset}") from exc
    c = F.col(col) if isinstance(col, str) else col
    return F.md5(F.encode(c, charset))

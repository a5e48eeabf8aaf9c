"""Derived WARC records of web responses: linked metadata and plain text.

Every response gives a ``metadata`` record, which lists the source's headers and digests, and a
``conversion`` record with the page's plain text. Both name the response in WARC-Refers-To.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from quercus.llm.tables import table

RECORDS = ("page_id long, warc_type string, record_id string, refers_to string, target_uri string, "
           "content_type string, content_length long, block_digest string, record string")

#: Elements that start a new line of text.
_BLOCKS = frozenset("address article aside blockquote br div dd dl dt footer h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table td th tr ul".split())

# A tag ends at the first ">" outside quoted values, or with the page. Every branch of these patterns runs on to
# the end of the page if it must, so that a page is gone through once whatever it holds.
_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+(?:>|\Z)"""
_MARKUP = re.compile(rf"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)(?=[\s/>]){_REST}.*?(?:</\1(?=[\s/>]){_REST}|\Z)|<[!?][^>]*+(?:>|\Z)|</?([a-z][^\s/>]*+){_REST}""", re.S | re.I)
_TITLE = re.compile(rf"<title(?=[\s/>]){_REST}(.*?)(?:</title(?=[\s/>])|\Z)", re.S | re.I)
_BLANK = re.compile(r"[^\S\n]+")


def page_responses(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Response records of a table of raw pages (``page_id``, ``url``, ``html``).

    ``date`` is the capture time, which such a table does not hold. Record ids are derived from
    page id and address, so that a repeated run names the same records.
    """
    return pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("target_uri"), F.lit(date).alias("date"),
                        F.lit("text/html; charset=utf-8").alias("content_type"), F.coalesce("html", F.lit("")).alias("payload"),
                        F.sha1(F.concat_ws(" ", "page_id", "url").cast("binary")).alias("key"))


def derived_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for every response.

    ``responses`` has ``page_id``, ``target_uri``, ``date``, ``content_type``, ``payload`` and ``key`` (hex
    digits that identify the response). Returns the main headers as columns and the whole record
    in ``record``. Responses may also have ``record_id``, ``headers`` (a map, or an array of name and
    value where names repeat), ``block_digest`` and ``payload_digest``; these are passed on as they are,
    and what is absent or null is worked out from the rest. An empty payload gives an empty text; repeated responses give repeated records;
    an empty table gives none. Control characters in an address are percent-encoded.
    """
    def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in RECORDS.split(", ")]
        for rows in batches:
            for at in range(0, len(rows), 200):
                yield pd.DataFrame([r for row in rows.iloc[at : at + 200].itertuples() for r in _derive(row)], columns=columns)

    # pandas would turn ids beside a null into floats, so they pass as text
    rows = responses.select(F.col("page_id").cast("string"), "target_uri", "date", "content_type", "payload", "key", *_source_fields(responses))
    return rows.mapInPandas(derive, RECORDS.replace("page_id long", "page_id string")).withColumn("page_id", F.col("page_id").cast("long"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as WARC files, one for each partition, into the new folder ``path``."""
    records.select("record").write.option("lineSep", "\r\n\r\n").text(path)


def derived_page_records(spark: SparkSession, folder: str) -> DataFrame:
    """The derived records of the whole ``pages`` table."""
    return derived_records(page_responses(table(spark, folder, "pages")))


def plain_text(page: str) -> str:
    """The visible text of a page, one line for each block of text."""
    def gap(markup: re.Match) -> str:
        return " " if not markup[2] else "\n" if markup[2].lower() in _BLOCKS else ""

    text = html.unescape(_MARKUP.sub(gap, page.replace("\n", " ")))
    return "\n".join(filter(None, (line.strip() for line in _BLANK.sub(" ", text).split("\n"))))


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _source_fields(responses: DataFrame) -> list[Column]:
    """The optional columns of responses, null where absent; headers as lines of name and value."""
    fields = [(F.col(c) if c in responses.columns else F.lit(None)).cast("string").alias(c) for c in ("record_id", "block_digest", "payload_digest")]
    if "headers" not in responses.columns:
        return [*fields, F.lit(None).cast("array<string>").alias("headers")]
    pairs = F.map_entries("headers") if isinstance(responses.schema["headers"].dataType, MapType) else F.col("headers")
    lines = F.transform(pairs.cast("array<struct<name:string,value:string>>"), lambda h: F.concat(h["name"], F.lit(": "), F.coalesce(h["value"], F.lit(""))))
    return [*fields, lines.alias("headers")]


def _derive(row) -> Iterator[tuple]:
    response = row.record_id or f"<urn:uuid:{uuid.UUID(row.key[:32])}>"
    uri = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", row.target_uri)
    payload = row.payload.encode()
    title = _TITLE.search(row.payload)
    fields = {"source-content-type": row.content_type, "source-content-length": len(payload), "source-payload-digest": row.payload_digest or digest(payload),
              **({"source-block-digest": row.block_digest} if row.block_digest else {}),
              "title": " ".join(html.unescape(title[1]).split()) if title else ""}
    lines = [f"{k}: {v}" for k, v in fields.items()]
    if row.headers is not None:
        lines += [f"source-header-{' '.join(part.strip() for part in re.split('[\r\n]+', h))}" for h in row.headers if h is not None]
    blocks = (("metadata", "application/warc-fields", "".join(f"{line}\r\n" for line in lines)),
              ("conversion", "text/plain; charset=utf-8", plain_text(row.payload)))
    for kind, content_type, text in blocks:
        block = text.encode()
        own = f"<urn:uuid:{uuid.uuid5(uuid.UUID(row.key[:32]), kind)}>"
        headers = {"WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": response, "WARC-Target-URI": uri, "WARC-Date": row.date,
                   "WARC-Block-Digest": digest(block), "Content-Type": content_type, "Content-Length": len(block)}
        head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
        yield (row.page_id, kind, own, response, uri, content_type, len(block), digest(block), f"WARC/1.1\r\n{head}\r\n{text}")

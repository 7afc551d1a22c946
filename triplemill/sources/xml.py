"""Read XML records from a text column or files, and parse them with an explicit schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplemill.scratch import materialize
from triplemill.session import temporary_conf
from triplemill.sources.files import FileSet
from triplemill.sources.pieces import RecordSyntax, read_pieces

_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "malformed",
}

_COMMENT = r"<!--(?:[^-]++|-(?!-))*+-->"
_INSTRUCTION = r"<\?(?!xml\s).*?\?>"
_MISC = rf"(?:\s++|{_COMMENT}|{_INSTRUCTION})*+"
_DOCTYPE = r"<!DOCTYPE[^\[>]*+(?:\[.*?\]\s*)?>"
_ROOT_NAME = (
    rf"(?s)\A\x{{FEFF}}?(?:<\?xml\s.*?\?>)?+{_MISC}(?:{_DOCTYPE}{_MISC})?+<([^\s/>]++)"
)
_START_TAG = _ROOT_NAME + r"""(?:[^"'/>]++|"[^"]*+"|'[^']*+')*+"""
_CONTENT = (
    rf"(?:[^<]++|{_COMMENT}|<!\[CDATA\[.*?\]\]>|{_INSTRUCTION}|<(?!/?\1[\s/>]))*+"
)

# Spark's parser stops at the end of the root element and ignores any trailing content.
_ENDS_WITH_ROOT = rf"{_START_TAG}(?:/>|>.*</\1\s*>){_MISC}\z"
_CONTENT_AFTER_ROOT = rf"{_START_TAG}>{_CONTENT}</\1\s*>{_MISC}."


def parse_xml(df: DataFrame, text: str, schema: str) -> DataFrame:
    """Replace a column of XML documents with ``root_name``, the schema's fields and ``malformed``.

    Attributes are prefixed with ``_`` in the schema. Names are case-sensitive and values are not
    trimmed. ``malformed`` holds the raw text of a malformed record and is null otherwise. The
    result is materialized because Spark's parser is case-sensitive only while
    ``spark.sql.caseSensitive`` is enabled.
    """
    parsed = df.withColumns(
        {
            "root_name": F.regexp_extract(text, _ROOT_NAME, 1),
            "root": F.from_xml(text, f"{schema}, malformed string", _OPTIONS),
        }
    ).select("*", "root.*")
    raw = F.col(text)
    corrupt_xml = F.when(
        ~raw.rlike(_ENDS_WITH_ROOT) | raw.rlike(_CONTENT_AFTER_ROOT), raw
    )
    result = parsed.withColumn("malformed", F.coalesce("malformed", corrupt_xml)).drop(
        text, "root"
    )
    with temporary_conf(df.sparkSession, "spark.sql.caseSensitive", "true"):
        return materialize(result)


def read_records(files: FileSet, elements: Sequence[str]) -> DataFrame:
    """Read the named elements as ``file_name, position, xml_text``, numbered from 1 per file.

    Large files are split at record boundaries. An unclosed record ends where the next one starts.
    """
    name = rf"(?:{'|'.join(elements)})(?=[\s/>])"
    ignored = r"(?s:<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>)"
    attrs = r"""(?:[^"'<>/]++|"[^"<]*+"|'[^'<]*+')*+"""
    end = rf"</{name}\s*>|<{name}{attrs}/>"
    syntax = RecordSyntax(
        quotes=("<!--", "<![CDATA[", "<?"),
        closing=r"-->|\]\]>|\?>",
        token=rf"[^<]++|{ignored}|(?!{end})<(?!!--|!\[CDATA\[|\?)",
        end=end,
        chunk_end=b">",
    )
    record = (
        rf"<{name}{attrs}(?:/>|(?:[^<]++|{ignored}|<(?!/?{name}))*+(?:</{name}\s*>)?)"
    )
    matches = F.array_remove(
        F.regexp_extract_all("text", F.lit(f"{ignored}|({record})"), 1), ""
    )
    splits = materialize(
        read_pieces(files, syntax).select("file_name", "offset", matches.alias("r"))
    )

    running_total = F.sum("n").over(Window.partitionBy("file_name").orderBy("offset"))
    counts = splits.select("file_name", "offset", F.size("r").alias("n"))
    indexed = splits.join(
        counts.withColumn("through", running_total), ["file_name", "offset"]
    )
    records = indexed.select(
        "file_name", "n", "through", F.posexplode("r").alias("i", "xml_text")
    )
    return records.selectExpr(
        "file_name", "through - n + i + 1 AS position", "xml_text"
    )

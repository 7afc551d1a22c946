"""Load column renames, value mappings and namespace prefixes from YAML or JSON files."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from triplemill.filesystem import FileSystem


def read_mapping(spark: SparkSession, path: str | None) -> dict[str, Any]:
    """Read a possibly nested mapping with scalars as strings, or return ``{}`` if no path is given.

    Column values are strings, so keys such as ``007`` or ``NO`` are preserved verbatim. A YAML
    value that is empty, ``~`` or ``null`` is parsed as ``None``.
    """
    if path is None:
        return {}
    text = FileSystem(spark, path).read_text(path)
    parsed = json.loads(text) if path.endswith(".json") else _parse_yaml(text)
    if not isinstance(parsed, dict):
        raise ValueError(f"{path} does not hold a mapping")
    return _stringify_scalars(parsed)


def _parse_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise ValueError(
            "Reading YAML needs PyYAML; install it or use a .json file"
        ) from error

    def convert_node(node: yaml.Node | None) -> Any:
        if isinstance(node, yaml.MappingNode):
            return {key.value: convert_node(value) for key, value in node.value}
        return None if node is None or node.tag.endswith(":null") else node.value

    return convert_node(yaml.compose(text, yaml.SafeLoader))


def _stringify_scalars(value: Any) -> Any:
    if isinstance(value, dict):
        return {
            key: _stringify_scalars(nested_value) for key, nested_value in value.items()
        }
    return value if value is None or isinstance(value, str) else json.dumps(value)

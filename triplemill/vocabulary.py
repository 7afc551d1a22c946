"""Standard W3C namespaces and the register's configurable namespaces."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields


@dataclass(frozen=True)
class Namespace:
    """An IRI prefix with terms accessible by attribute or key: ``RDF.type``, ``SH["class"]``."""

    iri: str

    def __getitem__(self, local_name: str) -> str:
        return self.iri + local_name

    def __getattr__(self, local_name: str) -> str:
        if local_name.startswith("_"):
            raise AttributeError(local_name)
        return self.iri + local_name


RDF = Namespace("http://www.w3.org/1999/02/22-rdf-syntax-ns#")
RDFS = Namespace("http://www.w3.org/2000/01/rdf-schema#")
OWL = Namespace("http://www.w3.org/2002/07/owl#")
XSD = Namespace("http://www.w3.org/2001/XMLSchema#")
SH = Namespace("http://www.w3.org/ns/shacl#")
SKOS = Namespace("http://www.w3.org/2004/02/skos/core#")

_W3C_NAMESPACES = {
    "rdf": RDF,
    "rdfs": RDFS,
    "owl": OWL,
    "xsd": XSD,
    "sh": SH,
    "skos": SKOS,
}

# The languages in which the register is published.
LANGUAGES = ("de", "en", "fr", "it")


@dataclass(frozen=True)
class Vocabulary:
    """The namespaces a register uses to mint IRIs and resolve properties.

    ``kb`` and ``kbp`` are the entity and property namespaces of the external knowledge base that
    provides hazard codes. ``abbreviations`` extends or overrides the prefixes in Turtle output.
    """

    base: Namespace = Namespace("https://register.example/crop/")
    product: Namespace = Namespace("https://register.example/crop/product/")
    substance: Namespace = Namespace("https://register.example/crop/substance/")
    company: Namespace = Namespace("https://register.example/crop/company/")
    use: Namespace = Namespace("https://register.example/crop/use/")
    ghs: Namespace = Namespace("https://register.example/crop/ghs/")
    code: Namespace = Namespace("https://register.example/crop/code/")
    schema: Namespace = Namespace("http://schema.example/")
    unit: Namespace = Namespace("http://units.example/unit/")
    kb: Namespace = Namespace("http://kb.example/entity/")
    kbp: Namespace = Namespace("http://kb.example/prop/")
    abbreviations: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_prefixes(cls, prefixes: Mapping[str, str]) -> Vocabulary:
        """Build a vocabulary from a prefix map, where ``""`` or ``"base"`` is the base prefix."""
        bindings = {_prefix_of(name): iri for name, iri in prefixes.items()}
        namespaces = {
            name: Namespace(bindings[_prefix_of(name)])
            for name in cls._namespace_names()
            if _prefix_of(name) in bindings
        }
        return cls(**namespaces, abbreviations=bindings)

    @property
    def prefixes(self) -> dict[str, str]:
        """Prefix bindings for Turtle output. ``schema`` cannot be rebound or omitted."""
        standard = {
            prefix: namespace.iri for prefix, namespace in _W3C_NAMESPACES.items()
        }
        configured = {
            _prefix_of(name): getattr(self, name).iri
            for name in self._namespace_names()
        }
        aliased_iris = set(self.abbreviations.values())
        bindings = {
            prefix: iri
            for prefix, iri in (standard | configured).items()
            if iri not in aliased_iris
        }
        bindings.update(self.abbreviations)
        non_schema = {
            prefix: iri for prefix, iri in bindings.items() if iri != self.schema.iri
        }
        return non_schema | {"schema": self.schema.iri}

    @classmethod
    def _namespace_names(cls) -> list[str]:
        return [
            member.name
            for member in fields(cls)
            if isinstance(member.default, Namespace)
        ]


def _prefix_of(name: str) -> str:
    return "" if name == "base" else name


REGISTER = Vocabulary()

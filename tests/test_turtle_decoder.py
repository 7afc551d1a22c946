"""Unit tests for Turtle parsing that run without Spark."""

import pytest

from triplemill.sources.turtle_decoder import (
    Decoder,
    extract_directives,
    merge_directives,
    resolve_iri,
)
from triplemill.vocabulary import RDF, XSD


def decode(text):
    return Decoder(lambda label: f"_:{label}").read("@prefix : <n:> . " + text).triples


@pytest.mark.parametrize(
    ("written", "expected"),
    [
        ('"a # b ; <c>"', ("a # b ; <c>", "literal", XSD.string, "")),
        ("'it\\'s'@EN-gb", ("it's", "literal", RDF.langString, "en-gb")),
        ('"""a "b"\r\n""c"""', ('a "b"\r\n""c', "literal", XSD.string, "")),
        ("''''''", ("", "literal", XSD.string, "")),
        ('""', ("", "literal", XSD.string, "")),
        (r'"\t\\n\U0001F33F"', ("\t\\n\N{HERB}", "literal", XSD.string, "")),
        ('"x" ^^ :t', ("x", "literal", "n:t", "")),
        ('"x"@prefix', ("x", "literal", RDF.langString, "prefix")),
        ("+07", ("+07", "literal", XSD.integer, "")),
        ("-.50", ("-.50", "literal", XSD.decimal, "")),
        ("1.E-2", ("1.E-2", "literal", XSD.double, "")),
        ("false", ("false", "literal", XSD.boolean, "")),
        (":", ("n:", "iri", "", "")),
        (r":1a-b.c:d\+e%20ü", ("n:1a-b.c:d+e%20ü", "iri", "", "")),
        ("<http://e/a#b>", ("http://e/a#b", "iri", "", "")),
        ("_:1.a", ("_:1.a", "bnode", "", "")),
        ("( )", (RDF.nil, "iri", "", "")),
    ],
)
def test_parses_term_directly_before_final_dot(written, expected):
    assert decode(f":s :p {written}.") == [("n:s", "n:p", *expected)]


def test_parses_predicate_and_object_lists():
    triples = decode(":s a :C, :D ;; # comment\n :p :o ; .")
    assert [triple[:3] for triple in triples] == [
        ("n:s", RDF.type, "n:C"),
        ("n:s", RDF.type, "n:D"),
        ("n:s", "n:p", "n:o"),
    ]


def test_nested_blank_nodes_and_collections_are_linked():
    triples = decode(":s :p ( 1 [ :q ( 2 ) ] () ) .")
    objects = {(s, p.removeprefix(RDF.iri)): o for s, p, o, *_ in triples}
    assert len(objects) == len(triples) == 10

    def traverse(*path):
        node = "n:s"
        for predicate in ("n:p", *path):
            node = objects[node, predicate]
        return node

    assert traverse("first") == "1"
    assert traverse("rest", "first", "n:q", "first") == "2"
    assert (
        traverse("rest", "rest", "first") == traverse("rest", "rest", "rest") == RDF.nil
    )


@pytest.mark.parametrize(
    ("text", "n_triples"),
    [
        ("", 0),
        ("# only a comment", 0),
        ("[ :p 1 ] .", 1),
        ("[] :p [] .", 1),
        ("(1) :p 2 .", 3),
    ],
)
def test_unusual_but_valid_documents(text, n_triples):
    assert len(decode(text)) == n_triples


def test_directives_apply_only_to_subsequent_statements():
    triples = decode("""
        :a :a :a . BASE <http://e/x/y> prefix : <z#> :a <../b> <> .
        @base <w/> . @prefix a: <> . a:a a <#c> .
    """)
    assert [triple[:3] for triple in triples] == [
        ("n:a", "n:a", "n:a"),
        ("http://e/x/z#a", "http://e/b", "http://e/x/y"),
        ("http://e/x/w/a", RDF.type, "http://e/x/w/#c"),
    ]


# Synthetic statements that are deliberately malformed.
@pytest.mark.parametrize(
    "text",
    [
        ":s :p :o",
        ":s :p .",
        ":s :p :o :g .",
        ":s :p :o, .",
        ":s :p :o . .",
        ":s ; :p :o .",
        "x:s :p :o . @prefix x: <n:> .",
        '"s" :p :o .',
        "true :p :o .",
        "a :p :o .",
        ":s _:p :o .",
        ":s :p a .",
        ":s :p TRUE .",
        "[] .",
        "( 1 ) .",
        ":s :p [ :q 1 .",
        ":s :p [ :q 1 . ] .",
        ":s :p ( 1 .",
        ':s :p "a\nb" .',
        ':s :p "a .',
        ':s :p """a" .',
        ':s :p """a"""" .',
        r':s :p "a\qb" .',
        r':s :p "\U00110000" .',
        r':s :p "\U0000D800" .',
        ':s :p "a"@1 .',
        ':s :p "a"@en^^:t .',
        ":s :p <a b> .",
        ":s :p :-o .",
        ":s :p 1.2.3 .",
        "@prefix x: <n:>",
        "PREFIX x: <n:> .",
        "@PREFIX x: <n:> .",
        "@prefix x:y <n:> .",
        "@prefix",
    ],
)
def test_syntax_errors(text):
    with pytest.raises(ValueError, match="expected"):
        decode(text)


def test_error_message_includes_line_number():
    with pytest.raises(
        ValueError, match="line 3: expected a declared prefix but found 'x:o .'"
    ):
        decode(":s :p 1 .\r\n\n:s :p x:o .\n:t :p 2 .")


# Examples from RFC 3986, section 5.4.
@pytest.mark.parametrize(
    ("reference", "expected"),
    [
        ("g:h", "g:h"),
        ("./g", "http://a/b/c/g"),
        ("/g", "http://a/g"),
        ("//g", "http://g"),
        ("?y", "http://a/b/c/d;p?y"),
        ("#s", "http://a/b/c/d;p?q#s"),
        ("", "http://a/b/c/d;p?q"),
        (".", "http://a/b/c/"),
        ("../..", "http://a/"),
        ("../../../g", "http://a/g"),
        ("g/../h", "http://a/b/c/h"),
        ("g?y/../x", "http://a/b/c/g?y/../x"),
    ],
)
def test_relative_references(reference, expected):
    assert resolve_iri(reference, "http://a/b/c/d;p?q") == expected


def test_directives_are_extracted_only_outside_strings_and_merge_keeps_latest():
    text = '@base <http://e/> . <s> <p> "@prefix x: <no> .", "y"@base . # BASE <no>\nPREFIX a: <a/>'
    merged = merge_directives(
        "PREFIX a: <n:old> PREFIX b: <n:b>", extract_directives(text)
    )
    assert merged == "PREFIX a: <http://e/a/> PREFIX b: <n:b> BASE <http://e/>"

"""Tests that a Turtle file yields the same triples wherever it is split. All inputs are synthetic."""

import gzip
import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.building import write_tree
from tests.comparing import assert_rows_equal, collect_rows
from triplemill.sources import pieces, turtle_cuts, turtle_reader
from triplemill.sources.files import FileSet
from triplemill.sources.turtle_decoder import classify_tokens

PREFIXES = "@prefix : <n:> . PREFIX base: <n:base/> "
TERMS = [
    *(":a", "base:b.c", r":d\,\(e\#", "<r#;[>", "_:x", "1.5", "-2", "true", "()", "[]"),
    *('"a . ] \\" #"', "''", '"x"@base', '"\N{HERB}" @de', '"1"^^:t', '"2" ^^ <t>'),
    *('"""" ;( \'\'\'"""', "'''@prefix : <no> . '''"),
]


def random_turtle(rng, n_statements, gap=" "):
    """Generate Turtle with nested blank nodes and collections, using both directive styles."""

    def random_sequence(make_item, max_items, separator):
        return f"{gap}{separator}".join(
            make_item() for _ in range(rng.randint(1, max_items))
        )

    def random_nested_term(depth):
        if rng.random() < 0.5:
            return f"[{random_property_list(depth - 1)}{gap}]"
        return f"({random_sequence(lambda: random_term(depth - 1), 12, ' ')})"

    def random_term(depth):
        return (
            random_nested_term(depth)
            if depth and rng.random() < 0.2
            else rng.choice(TERMS)
        )

    def random_property_list(depth):
        def random_property():
            return f"{rng.choice(['a', ':p', '<q>'])} {random_sequence(lambda: random_term(depth), 6, ',')}"

        return random_sequence(
            random_property, 4, rng.choice([";", ";;"])
        ) + rng.choice(["", ";"])

    def random_statement():
        subject = rng.choice([":s", "_:x", "[]", "()", random_nested_term(2)])
        directive = rng.choice(
            ["@base <d/>.", "BASE<e/>", "@prefix:<f#> .", "prefix : <g#>"]
        )
        return rng.choice(
            [
                f"{subject} {random_property_list(2)} .",
                f"[{random_property_list(1)}].",
                directive,
            ]
        )

    return (
        PREFIXES
        + "BASE <http://e/> "
        + " ".join(random_statement() for _ in range(n_statements))
    )


def decode_in_chunks(text, split_offsets):
    triples, preamble = [], ""
    for start, stop in pairwise([0, *split_offsets, len(text)]):
        chunk_text = text[start:stop]
        has_more = stop < len(text)
        chunk = {
            "file_name": "f",
            "offset": start,
            "first_line": 1,
            "preamble": preamble,
        }
        chunk |= {"text": chunk_text.encode(), "pauses": has_more}
        triples += sum(
            turtle_reader._iter_triple_batches(chunk, shared_labels=False), []
        )
        preamble = turtle_cuts.next_preamble(
            preamble, turtle_cuts.summarise_split(chunk_text, start, has_more)
        )
        assert len(preamble) < 2000
    return triples


@pytest.mark.parametrize("share", [1, 0.2, 0.02])
def test_parser_resumes_from_saved_stack_between_any_two_terms(share):
    for seed in range(25):
        rng = random.Random(seed)
        text = random_turtle(rng, 6)
        split_offsets = [
            token.start()
            for (prev_token, _), (token, in_directive) in pairwise(
                classify_tokens(text)
            )
            if not (
                in_directive
                or token["tag"]
                or "^^" in (prev_token["mark"], token["mark"])
            )
            and rng.random() < share
        ]
        assert decode_in_chunks(text, split_offsets) == decode_in_chunks(text, [])


def test_long_lines_and_large_nested_terms_are_split_into_small_chunks(
    spark, tmp_path, cut_files, monkeypatch
):
    names = [f":n{n}" for n in range(900)]
    single_line = random_turtle(random.Random(1), 30, gap="")
    valid = {
        "one line.ttl": single_line,
        "one line.ttl.gz": gzip.compress(single_line.encode()),
        "comments.ttl": random_turtle(random.Random(2), 9, gap=" # ] . '''\r\n")
        + " #"
        + " ." * 60,
        "no spaces.ttl": "".join(f"<s{n}><p><o{n}>." for n in range(400)),
        "bracket.ttl": f"{PREFIXES}:s :p [ {' 1;'.join(names)} [ :q {','.join(names)} ] ] .",
        "list of names.ttl": f"{PREFIXES}({' '.join(names)}) :p (({'<a><b>' * 900})) .",
        "list of texts.ttl": f"""{PREFIXES}:s :p ({'"a""b"' * 900}) .""",
        "deep.ttl": f"{PREFIXES}:s :p {'[:p(' * 700}{')]' * 700} .",
    }
    invalid = {
        "unclosed.ttl": f"{PREFIXES}:s :p [ :q {','.join(names)}",
        "wrong bracket.ttl": f"{PREFIXES}:s :p ( {'\n'.join(names)} ] .",
        "comma in list.ttl": f"{PREFIXES}:s :p ( {' '.join(names)} , {' '.join(names)} ) .",
        "closed twice.ttl": f"{PREFIXES}:s :p [ :q {','.join(names)} ] ] , {','.join(names)} .",
    }
    input_dir = write_tree(tmp_path, valid | invalid)
    baseline = turtle_reader.read_turtle(FileSet(spark, input_dir))

    def read_and_measure(files, syntax):
        chunks = pieces.read_pieces(files, syntax)
        max_chunk_sizes.update(
            chunks.groupBy("file_name").agg(F.max(F.length("text"))).collect()
        )
        return chunks

    max_chunk_sizes = {}
    monkeypatch.setattr(turtle_reader, "read_pieces", read_and_measure)
    cut_files(53)
    chunked = turtle_reader.read_turtle(FileSet(spark, input_dir))

    assert "\n" not in single_line and len(single_line) > 5000
    assert (
        len(max_chunk_sizes) == len(valid | invalid)
        and max(max_chunk_sizes.values()) < 300
    ), max_chunk_sizes
    assert_rows_equal(chunked.in_order(), collect_rows(baseline.in_order()))
    error_exprs = "source_file", "substring_index(error, ' but found', 1)"
    assert_rows_equal(
        chunked.errors.selectExpr(*error_exprs),
        collect_rows(baseline.errors.selectExpr(*error_exprs)),
    )
    assert_rows_equal(chunked.errors.select("source_file"), zip(invalid))

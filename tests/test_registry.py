"""Tests for parsing and converting the XML register and its code lists."""

from pathlib import Path

import pytest

from tests.brute_force import registry as by_hand
from tests.building import expand_iri, write_tree
from tests.comparing import assert_rows_equal, collect_rows
from triplemill.functions.terms import TRIPLE_COLUMNS
from triplemill.plans.registry import convert_register, flatten_register
from triplemill.plans.turtle import read_export
from triplemill.queries.tables import SCHEMAS
from triplemill.register.code_lists import build_code_list_graph
from triplemill.register.xml_graph import build_ingredient_graph
from triplemill.register.xml_tables import (
    ParsedRegister,
    build_indication_table,
    build_product_table,
    unknown_keys,
)
from triplemill.sizing import create_small_df

WELL_FORMED = [
    """<?xml version="1.0"?><!-- <Other/> -->
    <Product id="p1" name=" A &amp; B&#10;" wNbr="" exhaustionDeadline="2027-02-29"
             soldoutDeadline="2028-02-29" isSalePermission="1">
      <Remark><Ingredient inPercent="9"/></Remark>
      <ProductInformation>
        <CodeR primaryKey="7"/><CodeR primaryKey="7"/><CodeS/><PermissionHolderKey primaryKey="h"/>
        <!-- <Ingredient inPercent="1"/> --><Remark><![CDATA[</Product><Indication/>]]></Remark>
        <Ingredient/>
        <Indication dosageFrom="1,5" dosageTo="2.50" waitingPeriod="7" expenditureForm="1e3">
          <Culture primaryKey="c"/>
          <Pest primaryKey="1"/><Pest primaryKey="2"/><Pest primaryKey="1"/>
          <Obligation primaryKey="9"/><Obligation primaryKey="10"/><Obligation primaryKey=""/>
        </Indication>
        <Ingredient inPercent="07.50" inGrammPerLitre="NaN">
          <SubstanceType>ACT<!-- c -->IVE</SubstanceType>
          <Substance primaryKey="7"/><Substance primaryKey="7"/><Substance primaryKey="a b"/>
        </Ingredient>
        <Indication/>
      </ProductInformation>
    </Product> <!-- end -->""",
    '<Parallelimport id="i1" admissionnumber="D-1/>" producingCountryPrimaryKey="1"/>',
    '<Product id=" padded"><ProductInformation><Ingredient/></ProductInformation></Product>',
    '<Product isSalePermission="TRUE"><ProductInformation/></Product>',
    """<Product id="p2" NAME="wrong case"><ProductInformation><ingredient inPercent="1"/>
    <INDICATION/><coder primaryKey="1"/><Ingredient inPercent="2"/></ProductInformation>
    </Product>""",
]

# Synthetic records that are deliberately malformed.
MALFORMED = [
    "",
    '<Product id="x"><ProductInformation><Ingredient/>',
    '<Product id="x" name="A & B"/>',
    '<Product id="x" id="y"/>',
    '<Product id="x"><A></B></Product>',
    '<Product id="x"/>trailing',
    '<Product id="x"/><!-- a--b -->',
    '<X><X/></X><Product id="x"/>',
    '<Product id="x"></Product><Product id="y"></Product>',
]

RAW_RECORDS = [*enumerate(WELL_FORMED + MALFORMED), (0, WELL_FORMED[0])]
PARSED_RECORDS = by_hand.parse(
    {"record_no": record_no, "xml_text": text} for record_no, text in RAW_RECORDS
)

ENTRIES = [
    {
        "list_name": "Substance",
        "entry_key": "7",
        "parent_keys": ["7", None, "a b"],
        "descriptions": [
            None,
            {"label": " Zink ", "lang": "de", "short_code": ""},
            {"label": "Abc", "lang": "DE", "short_code": None},
            {"label": " ", "lang": None, "short_code": " Zn"},
        ],
    },
    {
        "list_name": "Substance",
        "entry_key": "7",
        "parent_keys": None,
        "descriptions": None,
    },
    {"list_name": "CodeR", "entry_key": "8", "parent_keys": [], "descriptions": []},
    {
        "list_name": "Pest",
        "entry_key": "not safe",
        "parent_keys": ["1"],
        "descriptions": [],
    },
]


@pytest.fixture(scope="module")
def register(spark):
    return ParsedRegister.from_table(
        create_small_df(spark, RAW_RECORDS, SCHEMAS["registry_records"])
    )


@pytest.fixture(scope="module")
def entries(spark):
    return create_small_df(
        spark, [list(entry.values()) for entry in ENTRIES], SCHEMAS["code_entries"]
    )


def test_flattened_tables_match_element_tree_reference(register, entries, output):
    expected = {
        "products": list(by_hand.products(PARSED_RECORDS)),
        "ingredients": list(by_hand.ingredients(PARSED_RECORDS, ENTRIES)),
        "indications": list(by_hand.indications(PARSED_RECORDS)),
        "product_codes": list(by_hand.product_codes(PARSED_RECORDS, ENTRIES)),
    }
    outcome = flatten_register(register, entries, output)
    for name, rows in expected.items():
        assert_rows_equal(outcome.run.read_table(name), rows)
    assert_rows_equal(
        outcome.result, [(name, len(rows)) for name, rows in expected.items()]
    )
    assert_rows_equal(
        outcome.run.read_table("malformed_records"),
        enumerate(MALFORMED, len(WELL_FORMED)),
    )


def test_unknown_keys_and_ingredient_triples_match_element_tree_reference(
    register, entries
):
    records = register.records
    assert_rows_equal(
        unknown_keys(records, entries),
        by_hand.find_unknown_keys(PARSED_RECORDS, ENTRIES),
    )
    assert_rows_equal(
        build_ingredient_graph(records), by_hand.ingredient_graph(PARSED_RECORDS)
    )


def test_reads_multi_record_xml_files(spark, register, tmp_path):
    products_xml = "".join(WELL_FORMED).removeprefix('<?xml version="1.0"?>')
    files = {
        "a.xml": f"<Register><Products>{products_xml}</Products></Register>",
        "notes.txt": "<",
    }
    file_records = ParsedRegister.from_files(spark, write_tree(tmp_path, files)).records
    assert file_records.select("record_no").distinct().count() == len(WELL_FORMED)
    for build_table in (build_product_table, build_indication_table):
        expected = collect_rows(build_table(register.records).drop("record_no"))
        assert_rows_equal(build_table(file_records).drop("record_no"), expected)


def test_code_lists_skip_null_blank_and_unsafe_values(entries):
    zinc = expand_iri("code:Substance/7")
    assert_rows_equal(
        build_code_list_graph(entries).select("s", "p", "o", "o_lang"),
        [
            (zinc, expand_iri("rdf:type"), expand_iri("code:Substance"), ""),
            (zinc, expand_iri("skos:broader"), zinc, ""),
            (zinc, expand_iri("schema:name"), "Zink", "de"),
            (zinc, expand_iri("schema:name"), "Abc", "de"),
            (zinc, expand_iri("schema:identifier"), " Zn", ""),
            (
                expand_iri("code:CodeR/8"),
                expand_iri("rdf:type"),
                expand_iri("code:CodeR"),
                "",
            ),
        ],
    )


def test_convert_register_writes_one_turtle_directory_per_class(
    register, entries, output
):
    outcome = convert_register(register, entries, output)
    actual = {row[:4] for row in collect_rows(outcome.result)}
    expected = [
        ("products", "product:p1", "schema:name", "A & B"),
        ("products", "product:p1", ":soldOutDeadline", "2028-02-29"),
        ("products", "product:p1", ":salePermission", "true"),
        ("products", "product:p1", ":hazardStatement", expand_iri("code:CodeR/7")),
        ("imports", "product:i1", "rdf:type", expand_iri(":ParallelImport")),
        ("imports", "product:i1", ":producingCountry", expand_iri("code:Country/1")),
        ("ingredients", "product:p1", ":ingredient", "_:r0_2"),
        ("indications", "product:p1", ":indication", expand_iri("use:r0_1")),
        ("indications", "use:r0_1", ":dosageTo", "2.50"),
        ("indications", "use:r0_1", ":pest", expand_iri("code:Pest/2")),
        (
            "holders",
            "code:PermissionHolderKey/h",
            ":holdsPermission",
            expand_iri("product:p1"),
        ),
        ("hazard_codes", "code:CodeR/8", "rdf:type", expand_iri("code:CodeR")),
        ("codes", "code:Substance/7", "schema:name", "Zink"),
    ]
    assert {
        (partition, expand_iri(s), expand_iri(p), o) for partition, s, p, o in expected
    } <= actual
    assert not {row[2] for row in actual} & {
        expand_iri(":exhaustionDeadline"),
        expand_iri(":dosageFrom"),
    }
    assert outcome.figures["n_malformed_records"] == len(MALFORMED)

    exported = read_export(outcome.run).statements
    by_directory = exported.selectExpr(
        "substring_index(source_file, '/', 1)", *TRIPLE_COLUMNS
    )
    assert_rows_equal(by_directory, collect_rows(outcome.result))
    assert (Path(outcome.run.path("turtle")) / "imports" / "part-0000000.ttl").exists()

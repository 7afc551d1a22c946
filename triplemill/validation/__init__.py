"""Graph validation against SHACL shapes and ontology axioms."""

"""End-to-end batch jobs. Each writes one numbered run under its output folder."""

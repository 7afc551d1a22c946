"""Mappings and reports that are specific to a register of crop-protection products."""

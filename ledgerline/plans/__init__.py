"""End-to-end analyses built from sources, functions and operators."""

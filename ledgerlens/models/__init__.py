"""Price feature tables and the regressions fitted on them."""

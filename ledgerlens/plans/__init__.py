"""Jobs over the six marketplace exports, each a function of (spark, base_dir)."""

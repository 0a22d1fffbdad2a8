"""Column-level building blocks: name rules, label text, age bands, coverage flags."""

"""Sources and sinks: export line tables, corpora, dictionaries and vector models."""

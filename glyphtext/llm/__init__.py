"""Jobs that turn a raw text corpus into training data.

Each module holds one operator with a general interface: source mixing, secret
scans, chat formatting, benchmark decontamination, archive conversion, URL
filters, near-duplicate search over text fingerprints and embeddings, quality
scoring and personal-data extraction. ``queries`` applies them to whole tables.
"""

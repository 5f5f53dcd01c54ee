"""Operators that prepare text collections for language-model training:
token files, secret and quality scans, duplicate removal, archives, URL
filters, benchmark decontamination and source mixing."""

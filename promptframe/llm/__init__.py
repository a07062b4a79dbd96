"""Prepare a text corpus for language-model training.

Each operator takes and returns DataFrames:

- ``warc``: write pages to ZIP-packaged web archives and read records back by byte range
- ``main_text``: extract the main content from HTML with a conditional random field
- ``quality_ranker``: learn document quality from preference pairs
- ``quality_rules``: filter outliers using adaptive thresholds per language and source
- ``language_model``: train a maximum-entropy language model and score texts with it
- ``licenses``: detect license notices with a set-containment join
- ``secret_scan``: detect and redact credentials by pattern and entropy
- ``spelling``: map rare spelling variants to their common form
- ``filter_audit``: report what each filter removes in every ordering, and its Shapley value
- ``simhash``: cluster near duplicates
- ``decontamination``: detect and remove benchmark passages
- ``bpe``: encode texts as token ids and decode them
- ``sharding``: partition the corpus into shards of equal byte size and similar metadata

``queries`` binds the operators to a dataset directory. The remaining modules are shared helpers.

Documents have ``doc_id`` and ``text`` columns. Other columns are passed through, unless an output
column of the same name replaces them. Texts are never split, so task memory scales with the
longest text; beyond that, a task only needs enough for a chunk of a few megabytes.
"""

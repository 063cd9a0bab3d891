"""Operators that prepare text and vectors for training language models.

Each module holds one operator with its general interface; ``jobs`` applies
them to a folder of tables (``documents``, ``labels``, ``benchmark``,
``embeddings``).

* ``vectors`` - approximate nearest neighbours by permutation index.
* ``lines`` - removal of repeated and nearly repeated lines.
* ``leaks`` - benchmark passages inside documents.
* ``languages`` - language identification as a mixture of languages.
* ``fingerprints`` - SimHash near-duplicate groups.
* ``compression`` - language-model scores from context-mixing bit predictors.
* ``blend`` - mixing sources to target weights.
* ``toxicity`` - toxic passages and document scores.
* ``quality`` - quality classifier with host and section evidence.
* ``secrets`` - credentials in text, found through a trigram index.
* ``licenses`` - license notices, found by diagonal voting.
* ``importance`` - documents drawn by their likeness to a target collection.
* ``whitening`` - vectors on their principal components, scaled to variance one.
"""

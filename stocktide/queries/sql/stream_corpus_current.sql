SELECT * FROM {{corpus_current}}

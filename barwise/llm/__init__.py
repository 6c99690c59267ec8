"""Jobs that clean, filter, score and tokenise text corpora for language-model training."""

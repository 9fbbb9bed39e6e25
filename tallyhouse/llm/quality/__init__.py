"""Document quality scoring with a model trained on labelled examples."""

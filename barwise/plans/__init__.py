"""Jobs that read a folder of landed tables and compose the operators."""

"""Column expressions and fixed vocabularies shared by every operator."""

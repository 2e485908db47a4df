"""DataFrame -> DataFrame operators over variants, tumour calls and gene annotations."""

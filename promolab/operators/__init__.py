"""DataFrame-to-DataFrame building blocks of the campaign study."""

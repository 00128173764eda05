"""Domain pipelines and the runnable jobs built on them."""

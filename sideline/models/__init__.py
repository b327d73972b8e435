"""MLlib models: the home-win classifiers with their published bundle, and the
betting models (over/under and cover trees, margin regression)."""

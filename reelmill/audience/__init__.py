"""User-film graph analytics: nearest neighbours, association rules, influence and near-duplicate accounts."""

SELECT DISTINCT city, measure, current_mean, previous_mean, scale FROM ${fire_terms}

SELECT feature, level, n_lines, n_returned, woe FROM ${level_evidence}

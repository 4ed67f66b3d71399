SELECT ticker, create_date, market_cap, enterprise_value, trailing_p_over_e, forward_p_over_e_1, n_rows FROM latest_stats

-- uses: extended_phrases>signal_phrases phrase_signals
FROM phrase_signals

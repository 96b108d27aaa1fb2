-- uses: observation_figures
FROM observation_figures

-- uses: condition_figures
FROM condition_figures

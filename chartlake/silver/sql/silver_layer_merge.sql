-- uses: merge_figures
FROM merge_figures

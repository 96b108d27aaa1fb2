-- uses: demographics
FROM demographics

-- uses: demographics
FROM demographics WHERE age > 50
